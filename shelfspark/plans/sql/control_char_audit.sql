SELECT column_name, value, count(*) AS row_count
FROM raw_books UNPIVOT (
    value FOR column_name IN (book_id, title, average_rating, ratings_count, text_reviews_count, publication_year))
WHERE regexp_matches(value, '[\x00-\x1F]')
GROUP BY ALL
