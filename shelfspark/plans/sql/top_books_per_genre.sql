SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY review_count DESC, book_id)::INTEGER AS rank,
       book_id, title AS book_title, review_count, shown_rating AS average_rating
FROM (SELECT DISTINCT book_id, unnest(genres) AS genre FROM books)
JOIN reviewed_books USING (book_id)
WHERE trim(genre, ' ') <> ''
QUALIFY rank <= 10
