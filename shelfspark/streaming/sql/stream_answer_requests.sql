SELECT request_id, rank, user_id, book_id, predicted_rating
FROM (SELECT DISTINCT request_id, user_id FROM user_requests)
JOIN user_lists USING (user_id)
