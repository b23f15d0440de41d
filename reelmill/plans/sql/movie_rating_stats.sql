SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM current_ratings LEFT JOIN catalog_entries USING (movie_id)
GROUP BY ALL
