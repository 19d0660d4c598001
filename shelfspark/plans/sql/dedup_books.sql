SELECT book_id, title, average_rating, ratings_count, text_reviews_count, publication_year, description, copies
FROM books
