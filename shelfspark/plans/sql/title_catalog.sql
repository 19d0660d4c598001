SELECT title, row_number() OVER (ORDER BY title) AS position, book_index, book_id, edition_count
FROM title_books
