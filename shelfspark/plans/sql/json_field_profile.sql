WITH required_fields AS (
    SELECT 'books' AS dataset, true AS required,
           unnest(['book_id', 'title', 'authors', 'average_rating', 'ratings_count', 'text_reviews_count',
                   'publication_year', 'description']) AS field
    UNION ALL
    SELECT 'reviews', true, unnest(['user_id', 'book_id', 'rating', 'review_text', 'date_added'])
),
mentions AS (
    SELECT dataset, line_id, entry.key AS field, arg_max(entry.type, entry.id) AS kind
    FROM delivered, json_each(object) entry
    GROUP BY ALL
    UNION ALL
    SELECT dataset, line_id, field, 'MISSING'
    FROM delivered
    JOIN required_fields USING (dataset)
    WHERE NOT list_contains(json_keys(object), field)
)
SELECT dataset, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS line_count,
       coalesce(required, false) AS required
FROM mentions
LEFT JOIN required_fields USING (dataset, field)
GROUP BY ALL
