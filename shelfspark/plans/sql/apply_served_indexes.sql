SELECT user_id, book_id, user_index, book_index, rating::FLOAT AS rating
FROM ratings
JOIN served_users USING (user_id)
JOIN served_books USING (book_id)
