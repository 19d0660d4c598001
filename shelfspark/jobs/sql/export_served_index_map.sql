SELECT nullif(book_id, '') AS book_id, book_index, title, average_rating, ratings_count, publication_year,
       features IS NOT NULL AS has_features
FROM served_books
LEFT JOIN books USING (book_id)
