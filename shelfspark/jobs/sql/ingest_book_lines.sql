SELECT line_id,
       CASE WHEN malformed THEN 'malformed' WHEN book_id IS NULL OR title IS NULL THEN 'dropped' ELSE 'kept' END
           AS status,
       book_id, title, [entry.author_id FOR entry IN authors] AS author_ids, average_rating, ratings_count,
       text_reviews_count, publication_year, description
FROM typed_books
WHERE source = 'delivery'
