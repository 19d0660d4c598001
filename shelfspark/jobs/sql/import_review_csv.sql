SELECT file_name, user_id, book_id, rating, review_text, date_added
FROM typed_reviews
WHERE source = 'export' AND has_keys AND rating IS NOT NULL
