SELECT author_id, count(DISTINCT book_id) AS book_count, count(rating) AS review_count,
       count(DISTINCT user_id) AS reviewer_count, round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS average_rating
FROM credits
LEFT JOIN reviews USING (book_id)
GROUP BY ALL
