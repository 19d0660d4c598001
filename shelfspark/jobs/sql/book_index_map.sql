SELECT book_id, row_number() OVER (ORDER BY rating_count DESC, book_id) - 1 AS book_index, rating_count, title,
       average_rating, ratings_count, publication_year
FROM (SELECT book_id, count(*) AS rating_count FROM ratings GROUP BY ALL)
LEFT JOIN books USING (book_id)
