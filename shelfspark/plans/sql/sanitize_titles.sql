SELECT book_id, regexp_replace(coalesce(title, ''), '[\x00-\x1F]', '', 'g') AS title_clean,
       (length(coalesce(title, '')) - length(title_clean))::INTEGER AS removed_count
FROM raw_books
