SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_index, count(*) AS rating_count
FROM ratings
GROUP BY user_id
