SELECT user_id, book_id, rating, review_text, date_added
FROM cleaned_reviews
