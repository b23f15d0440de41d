WITH
named AS (
    SELECT movie_id,
           nullif(regexp_extract(trim(title, ' '), ' \(([0-9]{4})\)$', 1), '') AS year_text,
           regexp_replace(trim(title, ' ')[:-8], '^(.*), (The|A|An)$', '\2 \1') AS name
    FROM catalog_entries
),
linked AS (
    SELECT movie_id, count(DISTINCT tconst) AS n_candidates, min(tconst) AS tconst
    FROM named
    LEFT JOIN (FROM basics_fields WHERE titleType = 'movie')
        ON startYear = year_text
        AND translate(primaryTitle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY movie_id
)
SELECT movie_id, n_candidates, tconst, averageRating AS average_rating
FROM linked LEFT JOIN last_title_ratings USING (tconst)
