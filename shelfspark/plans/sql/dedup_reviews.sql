SELECT user_id, book_id, review_text, date_added, rating, copies
FROM reviews
