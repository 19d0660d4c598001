SELECT user_id, book_id, review_text, date_added, rating, action
FROM merged_reviews
