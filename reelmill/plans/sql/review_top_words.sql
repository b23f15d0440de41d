-- DuckDB lower-cases letter by letter, so the two rules that look further are applied first:
-- a dotted capital I keeps its dot, and a capital sigma that ends a word takes its final form.
WITH
lowered AS (
    SELECT movie_id,
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
               AS lower_text
    FROM stored_events
    WHERE table_name = 'stream_reviews' AND movie_id IS NOT NULL
),
words AS (
    SELECT movie_id, unnest(list_distinct(regexp_extract_all(lower_text, '\pL{4,}'))) AS word
    FROM lowered
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS n_reviews
FROM words
GROUP BY movie_id, word
QUALIFY rank <= 10
