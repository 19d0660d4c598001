SELECT rating, unnest([25, 50, 75, 90, 99]) AS percentile, count(*) AS review_count,
       unnest(quantile_disc(review_length, [0.25, 0.5, 0.75, 0.9, 0.99])) AS approx_length
FROM measured_reviews
GROUP BY rating
