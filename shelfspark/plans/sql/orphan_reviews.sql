SELECT book_id, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       if(book_id IN (SELECT book_id FROM raw_books), 'untitled', 'missing') AS reason
FROM reviews
ANTI JOIN books USING (book_id)
GROUP BY book_id
