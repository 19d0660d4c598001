WITH judged AS (
    SELECT 'books' AS dataset, malformed, book_id IS NOT NULL AND title IS NOT NULL AS kept
    FROM typed_books
    WHERE source = 'delivery'
    UNION ALL
    SELECT 'reviews', malformed, (user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5) IS TRUE
    FROM typed_reviews
    WHERE source = 'delivery'
)
SELECT dataset, count(kept) AS raw_count, count(*) FILTER (malformed) AS malformed_count,
       count(*) FILTER (NOT malformed AND NOT kept) AS dropped_count, count(*) FILTER (kept) AS clean_count
FROM (VALUES ('books'), ('reviews')) AS datasets(dataset)
LEFT JOIN judged USING (dataset)
GROUP BY ALL
