SELECT profile_id, pick_no, title, rating, book_id, book_index, features IS NOT NULL AS has_features
FROM resolved_picks
