SELECT book_id, count(rank) AS list_count, count(*) FILTER (rank = 1) AS first_count,
       coalesce(rating_count, 0) AS rating_count
FROM trained_books
LEFT JOIN user_lists USING (book_id)
LEFT JOIN (SELECT book_id, count(*) AS rating_count FROM ratings GROUP BY ALL) USING (book_id)
GROUP BY ALL
