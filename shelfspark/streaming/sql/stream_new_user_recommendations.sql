SELECT profile_id, rank, book_id, score
FROM profile_lists
