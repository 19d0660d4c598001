SELECT nullif(book_id, '') AS book_id, nullif(title, '') AS title, authors_text AS authors, average_rating,
       ratings_count, text_reviews_count, publication_year, nullif(description, '') AS description,
       nullif(plain, '') AS description_clean,
       coalesce(len(string_split(plain, ' ')), -1)::INTEGER AS description_word_count
FROM (SELECT *, lower(regexp_replace(description, '[^a-zA-Z0-9 ]', '', 'g')) AS plain FROM cleaned_books)
