WITH directed AS (SELECT * FROM trained_books WHERE list_max(traits) > 0)
SELECT own.book_id,
       row_number() OVER (
           PARTITION BY own.book_id
           ORDER BY round(list_cosine_similarity(own.traits, other.traits), 13) DESC, other.book_index
       )::INTEGER AS rank,
       other.book_id AS similar_book_id,
       list_cosine_similarity(own.traits, other.traits) AS similarity
FROM directed own
JOIN directed other ON own.book_id <> other.book_id
QUALIFY rank <= 10
