SELECT count(*) AS n_rows,
       count(*) - count(title) AS missing_titles,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId FROM movie_fields))
           AS duplicate_ids,
       count(*) - count(parsed_id) AS invalid_ids
FROM movie_fields
