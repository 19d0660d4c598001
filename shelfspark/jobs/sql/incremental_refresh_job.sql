SELECT book_id, count(*) AS review_count, round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS average_rating,
       count(*) FILTER (action = 'inserted') AS added_count
FROM merged_reviews
SEMI JOIN books USING (book_id)
GROUP BY ALL
