SELECT row_number() OVER (ORDER BY review_count DESC, book_id)::INTEGER AS rank, book_id, review_count,
       shown_rating AS average_rating
FROM reviewed_books
QUALIFY rank <= 1000
