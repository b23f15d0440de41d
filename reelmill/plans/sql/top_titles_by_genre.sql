WITH
films AS (
    FROM basics_fields QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) = 1
),
entries AS (
    SELECT DISTINCT unnest(string_split(genres, ',')) AS genre, tconst,
           primaryTitle AS primary_title,
           try_cast(averageRating AS DOUBLE) AS average_rating,
           try_cast(numVotes AS BIGINT) AS num_votes
    FROM films JOIN last_title_ratings USING (tconst)
    WHERE titleType = 'movie'
      AND regexp_full_match(averageRating, '[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(numVotes, '[0-9]{1,18}')
)
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY average_rating DESC, num_votes DESC, tconst)::INT AS rank,
       tconst, primary_title, average_rating, num_votes
FROM entries
WHERE genre <> '' AND num_votes >= 100
QUALIFY rank <= 10
