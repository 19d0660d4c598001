WITH table_rows(table_name, review_count) AS (
    (SELECT 'top_reviewed_books', review_count FROM reviewed_books ORDER BY review_count DESC LIMIT 10)
    UNION ALL
    (SELECT 'top_rateable_books', review_count FROM rateable_books
     ORDER BY weighted_rateability_score DESC, book_id LIMIT 10)
    UNION ALL
    (SELECT 'most_active_users', count(*) FROM reviews GROUP BY user_id ORDER BY count(*) DESC LIMIT 10)
    UNION ALL
    SELECT 'review_count_vs_rating', review_count FROM reviewed_books
    UNION ALL
    SELECT 'review_length_categories', count(*) FROM measured_reviews GROUP BY review_length_category
    UNION ALL
    SELECT 'publication_year_trends', sum(review_count) FROM reviewed_books
    WHERE publication_year BETWEEN 1800 AND 2025 GROUP BY publication_year
)
SELECT table_name, count(review_count) AS row_count, coalesce(sum(review_count), 0)::BIGINT AS review_total
FROM unnest(['top_reviewed_books', 'top_rateable_books', 'most_active_users', 'review_count_vs_rating',
             'review_length_categories', 'publication_year_trends']) AS counted(table_name)
LEFT JOIN table_rows USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'review_length_summary', 1, NULL
