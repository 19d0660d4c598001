WITH stored(kind, id, id_index) AS (
    SELECT 'user', user_id, user_index FROM served_users
    UNION ALL
    SELECT 'book', book_id, book_index FROM served_books
),
rated(kind, id) AS (SELECT 'user', user_id FROM ratings UNION ALL SELECT 'book', book_id FROM ratings)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT kind, id, coalesce(last_index, -1) + row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, id), true
FROM rated
ANTI JOIN stored USING (kind, id)
LEFT JOIN (SELECT kind, max(id_index) AS last_index FROM stored GROUP BY ALL) USING (kind)
GROUP BY kind, id, last_index
