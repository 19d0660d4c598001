WITH mean_values AS (
    SELECT author_id, place, avg(trait) AS trait
    FROM credits JOIN trained_books USING (book_id), unnest(traits) WITH ORDINALITY AS vector(trait, place)
    GROUP BY ALL
),
directed AS (
    SELECT author_id, list(trait ORDER BY place) AS traits FROM mean_values GROUP BY ALL HAVING max(trait) > 0
)
SELECT own.author_id,
       row_number() OVER (
           PARTITION BY own.author_id
           ORDER BY round(list_cosine_similarity(own.traits, other.traits), 13) DESC, other.author_id
       )::INTEGER AS rank,
       other.author_id AS similar_author_id,
       list_cosine_similarity(own.traits, other.traits) AS similarity
FROM directed own
JOIN directed other ON own.author_id <> other.author_id
QUALIFY rank <= 10
