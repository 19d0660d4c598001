SELECT line_id,
       CASE WHEN malformed THEN 'malformed'
            WHEN user_id IS NULL OR book_id IS NULL THEN 'missing_key'
            WHEN rating BETWEEN 1 AND 5 THEN 'kept'
            ELSE 'bad_rating' END AS status,
       user_id, book_id, rating, review_text, date_added
FROM typed_reviews
WHERE source = 'delivery'
