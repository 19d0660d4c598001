SELECT review_length_category, count(*) AS review_count
FROM measured_reviews
GROUP BY ALL
