SELECT book_id, review_count, shown_rating AS average_rating
FROM reviewed_books
