SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, book_index)::INTEGER AS rank,
       book_id, predicted_rating
FROM user_scores
ANTI JOIN raw_reviews USING (user_id, book_id)
QUALIFY rank <= 10
