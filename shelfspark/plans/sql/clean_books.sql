SELECT book_id, title, authors_text AS authors, average_rating, ratings_count, text_reviews_count,
       publication_year, description
FROM cleaned_books
