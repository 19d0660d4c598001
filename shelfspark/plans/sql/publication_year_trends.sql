SELECT publication_year, count(*) AS review_count,
       round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS average_rating
FROM reviews
JOIN books USING (book_id)
WHERE publication_year BETWEEN 1800 AND 2025
GROUP BY ALL
