SELECT book_index, features
FROM served_books
WHERE features IS NOT NULL
