SELECT book_id, line_id, title, average_rating, ratings_count, text_reviews_count, publication_year
FROM book_updates
