SELECT total_reviews, count(DISTINCT user_id) AS user_count,
       round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS average_rating,
       sum(count(*)) OVER (ORDER BY total_reviews) / sum(count(*)) OVER () AS cumulative_review_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS total_reviews FROM reviews)
GROUP BY total_reviews
