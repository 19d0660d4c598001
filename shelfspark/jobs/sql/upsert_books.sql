SELECT book_id, title, average_rating, ratings_count, text_reviews_count, publication_year,
       CASE WHEN source = 'dump' THEN 'kept'
            WHEN count(*) OVER (PARTITION BY book_id) = 2 THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT * FROM books UNION ALL BY NAME SELECT * FROM book_updates)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line_id NULLS LAST) = 1
