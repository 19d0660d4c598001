SELECT book_id, title AS book_title, authors_text AS book_authors, publication_year, average_rating, ratings_count,
       review_count, mean_rating AS avg_user_rating
FROM reviewed_books
