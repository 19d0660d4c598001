SELECT month, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       if(month IS NULL, NULL, count(DISTINCT user_id) FILTER (month = first_month)) AS new_reviewer_count,
       round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS average_rating
FROM (SELECT *, strftime(added_at, '%Y-%m') AS month, min(month) OVER (PARTITION BY user_id) AS first_month
      FROM reviews)
GROUP BY month
