SELECT profile_id, rank, book_id, score, title, average_rating, ratings_count, publication_year
FROM profile_lists
LEFT JOIN books USING (book_id)
