SELECT user_index, user_id, rank, book_index, book_id, predicted_rating, title, average_rating, ratings_count,
       publication_year
FROM user_lists
JOIN books USING (book_id)
