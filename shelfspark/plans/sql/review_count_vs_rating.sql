SELECT book_id, title AS book_title, review_count, shown_rating AS average_rating
FROM reviewed_books
