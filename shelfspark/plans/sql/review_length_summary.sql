SELECT round(avg(review_length)::DECIMAL(38, 12), 2)::DOUBLE AS avg_review_length,
       min(review_length) AS min_review_length,
       max(review_length) AS max_review_length,
       round(stddev_samp(review_length)::DECIMAL(38, 12), 2)::DOUBLE AS stddev_review_length
FROM measured_reviews
