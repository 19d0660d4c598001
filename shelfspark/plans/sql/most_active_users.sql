SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS rank, user_id, count(*) AS total_reviews,
       round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS average_rating
FROM reviews
GROUP BY user_id
QUALIFY rank <= 10
