SELECT nullif(user_id, '') AS user_id, nullif(book_id, '') AS book_id, rating,
       nullif(review_text, '') AS review_text, nullif(date_added, '') AS date_added
FROM cleaned_reviews
