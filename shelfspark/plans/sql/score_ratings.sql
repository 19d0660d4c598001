SELECT user_id, book_id, rating, prediction
FROM predictions
WHERE prediction IS NOT NULL
