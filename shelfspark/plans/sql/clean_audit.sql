WITH outcomes AS (
    SELECT 'books' AS dataset, unnest(['null_key', 'blank_key', 'duplicate', 'kept']) AS outcome
    UNION ALL
    SELECT 'reviews', unnest(['null_key', 'unreadable_rating', 'rating_out_of_range', 'blank_key', 'duplicate',
                              'no_book', 'kept'])
),
judged AS (
    SELECT 'books' AS dataset,
           CASE WHEN book_id IS NULL OR title IS NULL THEN 'null_key'
                WHEN NOT has_keys THEN 'blank_key'
                WHEN row_number() OVER (PARTITION BY has_keys, book_id) > 1 THEN 'duplicate'
                ELSE 'kept' END AS outcome
    FROM typed_books
    WHERE source = 'dump'
    UNION ALL
    SELECT 'reviews',
           CASE WHEN user_id IS NULL OR book_id IS NULL THEN 'null_key'
                WHEN rating IS NULL THEN 'unreadable_rating'
                WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
                WHEN NOT has_keys THEN 'blank_key'
                WHEN row_number() OVER (
                    PARTITION BY rating BETWEEN 1 AND 5, user_id, book_id, review_text, date_added) > 1
                    THEN 'duplicate'
                WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'no_book'
                ELSE 'kept' END
    FROM typed_reviews
    WHERE source = 'dump'
)
SELECT dataset, outcome, count(judged.outcome) AS row_count
FROM outcomes
LEFT JOIN judged USING (dataset, outcome)
GROUP BY ALL
