SELECT user_id, book_id, rating, coalesce(updated_at, added_at) AS rated_at
FROM (SELECT * FROM ratings UNION ALL SELECT * FROM delivered_ratings)
QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY rated_at DESC NULLS LAST, rating) = 1
