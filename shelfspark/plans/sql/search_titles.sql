WITH entries AS (SELECT entry_id, regexp_extract_all(lower(text), '[\pL\pM\p{Nd}]+') AS typed FROM typed_titles),
offered AS (
    SELECT title, book_id, ' ' || array_to_string(regexp_extract_all(lower(title), '[\pL\pM\p{Nd}]+'), ' ') AS words
    FROM title_books
)
SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY title)::INTEGER AS rank, title, book_id,
       count(*) OVER (PARTITION BY entry_id) AS match_count
FROM entries, offered
WHERE list_bool_and([contains(words, ' ' || word) FOR word IN typed])
QUALIFY rank <= 10
