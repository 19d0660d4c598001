SELECT added_at::DATE AS day, count(*) AS review_count
FROM reviews
WHERE added_at IS NOT NULL
GROUP BY ALL
