SELECT book_id, average_rating, ratings_count, text_reviews_count, review_count, norm_ratings_count,
       norm_text_reviews_count, norm_review_count, weighted_rateability_score
FROM rateable_books
