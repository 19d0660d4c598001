SELECT user_id, book_id, review_text, date_added, rating, title AS book_title, authors_text AS book_authors,
       average_rating, ratings_count, text_reviews_count, publication_year, description AS book_description
FROM reviews
JOIN books USING (book_id)
