SELECT row_number() OVER (ORDER BY review_count DESC, book_id)::INTEGER AS rank, book_id, title AS book_title,
       authors_text AS book_authors, publication_year, average_rating, ratings_count, review_count,
       mean_rating AS avg_user_rating
FROM reviewed_books
QUALIFY rank <= 10
