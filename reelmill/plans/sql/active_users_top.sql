SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id,
       count(*) AS total_watches
FROM watches
GROUP BY user_id
QUALIFY rank <= 5
