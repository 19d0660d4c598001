SELECT user_id, rank, book_id, predicted_rating, title, average_rating, ratings_count, publication_year
FROM user_lists
SEMI JOIN user_requests USING (user_id)
JOIN books USING (book_id)
