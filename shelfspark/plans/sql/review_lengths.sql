SELECT user_id, book_id, date_added, review_text_clean, review_length, review_length_category
FROM measured_reviews
