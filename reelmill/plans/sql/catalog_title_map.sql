SELECT movie_id, title FROM catalog_entries
