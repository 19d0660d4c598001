SELECT book_id, lower(regexp_replace(description, '[^a-zA-Z0-9 ]', '', 'g')) AS description_clean,
       coalesce(len(string_split(description_clean, ' ')), -1)::INTEGER AS description_word_count
FROM cleaned_books
