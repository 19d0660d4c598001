SELECT publication_year, count(*) AS book_count
FROM books
WHERE publication_year BETWEEN 1800 AND 2025
GROUP BY ALL
