WITH unknown AS (
    SELECT title AS typed_title, count(*) AS pick_count FROM picks ANTI JOIN title_books USING (title) GROUP BY ALL
),
folded AS (
    SELECT title, lower(trim(regexp_replace(title, '[\x00-\x20]+', ' ', 'g'), ' ')) AS text
    FROM (SELECT title FROM picks UNION SELECT title FROM title_books)
),
-- Two texts are at most one edit apart if they agree before some place, and after it but for a skip or a swap.
closest AS (
    SELECT typed_title, offered.title AS suggested_title, book_id, (a.text <> b.text)::INTEGER AS edits
    FROM unknown JOIN folded a ON a.title = typed_title, title_books offered JOIN folded b ON b.title = offered.title
    WHERE abs(length(a.text) - length(b.text)) <= 1
      AND list_bool_or([left(a.text, i) = left(b.text, i)
                        AND (substr(a.text, i + 2) IN (substr(b.text, i + 1), substr(b.text, i + 2))
                             OR substr(a.text, i + 1) = substr(b.text, i + 2)
                             OR a.text[i + 2] || a.text[i + 1] || substr(a.text, i + 3) = substr(b.text, i + 1))
                        FOR i IN range(length(a.text) + 1)])
    QUALIFY row_number() OVER (PARTITION BY typed_title ORDER BY edits, book_index) = 1
)
SELECT typed_title, pick_count, suggested_title, book_id, edits,
       CASE WHEN typed_title IN (SELECT title FROM books) THEN 'not_in_model'
            WHEN edits IS NOT NULL THEN 'misspelt' ELSE 'unknown' END AS reason
FROM unknown
LEFT JOIN closest USING (typed_title)
