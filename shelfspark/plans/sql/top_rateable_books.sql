SELECT row_number() OVER (ORDER BY weighted_rateability_score DESC, book_id)::INTEGER AS rank, book_id,
       title AS book_title, average_rating, ratings_count, text_reviews_count, review_count,
       weighted_rateability_score
FROM rateable_books
QUALIFY rank <= 10
