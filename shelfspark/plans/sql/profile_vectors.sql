SELECT profile_id, position, value, weight_sum, book_count
FROM taste_values
