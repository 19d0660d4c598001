WITH text_columns AS (
    SELECT 'raw_books' AS table_name,
           unnest(['book_id', 'title', 'average_rating', 'ratings_count', 'text_reviews_count',
                   'publication_year', 'description']) AS column_name
    UNION ALL
    SELECT 'raw_reviews', unnest(['user_id', 'book_id', 'rating', 'review_text', 'date_added', 'date_updated'])
),
cells AS (
    SELECT 'raw_books' AS table_name, column_name, value
    FROM raw_books UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (authors, genres))))
    UNION ALL
    SELECT 'raw_reviews', column_name, value
    FROM raw_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length
FROM text_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
