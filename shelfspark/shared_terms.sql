-- The terms that the specifications in plans/sql, jobs/sql and streaming/sql share, in DuckDB's dialect.
WITH

-- Delivered lines that aren't blank. object is null unless the line is one JSON object.
delivered AS (
    SELECT dataset, line_id, file_name,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM (SELECT 'books' AS dataset, * FROM book_lines UNION ALL SELECT 'reviews', * FROM review_lines)
    WHERE regexp_matches(line, '[^\s\v]')
),

-- The records of the archived CSV files, each as the list of its fields.
csv_records AS (
    SELECT file_name,
           [nullif(if(field LIKE '"%', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
            FOR field IN regexp_extract_all(record || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_name, unnest(regexp_extract_all(content, '(?s)(?:"(?:[^"\\]|\\.)*"|[^\n])+')[2:]) AS record
          FROM review_csv_files
          WHERE file_name LIKE '%.csv')
),

book_texts AS (
    SELECT 'dump' AS source, * FROM raw_books
    UNION ALL BY NAME
    SELECT 'delivery' AS source, line_id, object IS NULL AS malformed,
           object ->> 'book_id' AS book_id,
           object ->> 'title' AS title,
           from_json(object -> 'authors', '[{"author_id": "VARCHAR", "role": "VARCHAR"}]') AS authors,
           object ->> 'average_rating' AS average_rating,
           object ->> 'ratings_count' AS ratings_count,
           object ->> 'text_reviews_count' AS text_reviews_count,
           object ->> 'publication_year' AS publication_year,
           object ->> 'description' AS description
    FROM delivered
    WHERE dataset = 'books'
),

review_texts AS (
    SELECT 'dump' AS source, * FROM raw_reviews
    UNION ALL BY NAME
    SELECT 'delivery' AS source, line_id, file_name, object IS NULL AS malformed,
           object ->> 'user_id' AS user_id,
           object ->> 'book_id' AS book_id,
           object ->> 'rating' AS rating,
           object ->> 'review_text' AS review_text,
           object ->> 'date_added' AS date_added,
           object ->> 'date_updated' AS date_updated
    FROM delivered
    WHERE dataset = 'reviews'
    UNION ALL BY NAME
    SELECT 'export' AS source, file_name, fields[1] AS user_id, fields[2] AS book_id, fields[3] AS rating,
           fields[4] AS review_text, fields[5] AS date_added
    FROM csv_records
    WHERE len(fields) = 5
),

-- How numbers and dates are spelt. The first group is the part that counts.
spelling AS (
    SELECT '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$' AS decimal_text,
           '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$' AS integer_text,
           '^[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})$' AS date_text
),

typed_books AS (
    SELECT raw.* REPLACE (
               [number FOR number IN [try_cast(regexp_extract(average_rating, decimal_text, 1) AS DOUBLE)]
                IF isfinite(number)][1] AS average_rating,
               try_cast(regexp_extract(ratings_count, integer_text, 1) AS INTEGER) AS ratings_count,
               try_cast(regexp_extract(text_reviews_count, integer_text, 1) AS INTEGER) AS text_reviews_count,
               try_cast(regexp_extract(publication_year, integer_text, 1) AS INTEGER) AS publication_year),
           '[' || array_to_string([if(entry IS NULL, 'null', format('{{{}, {}}}',
                                      coalesce(entry.author_id, 'null'), coalesce(entry.role, 'null')))
                                   FOR entry IN authors], ', ') || ']' AS authors_text,
           coalesce(trim(book_id, ' ') <> '' AND trim(title, ' ') <> '', false) AS has_keys,
           raw
    FROM book_texts raw, spelling
),

typed_reviews AS (
    SELECT raw.* REPLACE (
               [number FOR number IN [try_cast(regexp_extract(rating, decimal_text, 1) AS DOUBLE)]
                IF isfinite(number)][1] AS rating),
           try_strptime(regexp_extract(date_added, date_text, 1), '%b %d %H:%M:%S %z %Y')
               AT TIME ZONE 'UTC' AS added_at,
           try_strptime(regexp_extract(date_updated, date_text, 1), '%b %d %H:%M:%S %z %Y')
               AT TIME ZONE 'UTC' AS updated_at,
           coalesce(trim(user_id, ' ') <> '' AND trim(book_id, ' ') <> '', false) AS has_keys
    FROM review_texts raw, spelling
),

-- What cleaning keeps of the dumps: blanks and repeats are still there.
cleaned_books AS (
    SELECT * FROM typed_books WHERE source = 'dump' AND book_id IS NOT NULL AND title IS NOT NULL
),
cleaned_reviews AS (
    SELECT * FROM typed_reviews
    WHERE source = 'dump' AND user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),

-- The catalogue: one row per book.
books AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS copies
    FROM cleaned_books
    WHERE has_keys
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY ratings_count DESC NULLS LAST, raw) = 1
),
credits AS (
    SELECT DISTINCT book_id, entry.author_id
    FROM (SELECT book_id, unnest(authors) AS entry FROM books)
    WHERE trim(entry.author_id, ' ') <> ''
),

-- Ratings include repeats; reviews don't.
ratings AS (SELECT * FROM cleaned_reviews WHERE has_keys),
reviews AS (
    SELECT user_id, book_id, review_text, date_added, added_at, min(rating) AS rating, count(*) AS copies
    FROM ratings
    GROUP BY ALL
),

-- A mean goes through DECIMAL before it is rounded, so that an exact half goes up.
reviewed_books AS (
    SELECT *, round(mean_rating::DECIMAL(38, 12), 2)::DOUBLE AS shown_rating
    FROM books
    JOIN (SELECT book_id, count(*) AS review_count, avg(rating) AS mean_rating FROM reviews GROUP BY ALL)
        USING (book_id)
),

measured_reviews AS (
    SELECT *, regexp_replace(trim(coalesce(review_text, ''), ' '), '[\s\v]+', ' ', 'g') AS review_text_clean,
           if(review_text_clean = '', 0, len(string_split(review_text_clean, ' ')))::INTEGER AS review_length,
           CASE WHEN review_length <= 20 THEN 'Short' WHEN review_length <= 50 THEN 'Medium' ELSE 'Long' END
               AS review_length_category
    FROM reviews
    SEMI JOIN books USING (book_id)
),

rateable_books AS (
    SELECT *,
           coalesce((ratings_count::DOUBLE - min(ratings_count) OVER ())
                    / nullif(max(ratings_count::DOUBLE) OVER () - min(ratings_count) OVER (), 0), 0)
               AS norm_ratings_count,
           coalesce((text_reviews_count::DOUBLE - min(text_reviews_count) OVER ())
                    / nullif(max(text_reviews_count::DOUBLE) OVER () - min(text_reviews_count) OVER (), 0), 0)
               AS norm_text_reviews_count,
           coalesce((review_count::DOUBLE - min(review_count) OVER ())
                    / nullif(max(review_count::DOUBLE) OVER () - min(review_count) OVER (), 0), 0)
               AS norm_review_count,
           round((0.4 * average_rating + 0.25 * norm_ratings_count + 0.2 * norm_text_reviews_count
                  + 0.15 * norm_review_count)::DECIMAL(38, 12), 4)::DOUBLE AS weighted_rateability_score
    FROM (SELECT book_id, title, review_count,
                 coalesce(average_rating, 0) AS average_rating,
                 coalesce(ratings_count, 0) AS ratings_count,
                 coalesce(text_reviews_count, 0) AS text_reviews_count
          FROM reviewed_books)
),

-- What the deliveries change.
book_updates AS (
    SELECT * FROM typed_books
    WHERE source = 'delivery' AND has_keys
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line_id DESC) = 1
),
delivered_ratings AS (
    SELECT * FROM typed_reviews WHERE source = 'delivery' AND has_keys AND rating BETWEEN 1 AND 5
),
merged_reviews AS (
    SELECT user_id, book_id, review_text, date_added, rating, if(line_id IS NULL, 'kept', 'inserted') AS action
    FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM delivered_ratings)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id, review_text, date_added ORDER BY line_id NULLS FIRST) = 1
),

-- The saved model, and what it makes of every pair of reader and book.
trained_users AS (SELECT user_index, user_id, features::DOUBLE[] AS taste FROM served_users WHERE features NOTNULL),
trained_books AS (SELECT book_index, book_id, features::DOUBLE[] AS traits FROM served_books WHERE features NOTNULL),
predictions AS (
    SELECT ratings.*, list_dot_product(taste, traits) AS prediction
    FROM ratings
    LEFT JOIN trained_users USING (user_id)
    LEFT JOIN trained_books USING (book_id)
),
user_scores AS (
    SELECT user_index, user_id, book_index, book_id, list_dot_product(taste, traits) AS predicted_rating
    FROM trained_users, trained_books
),
user_lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, book_index)::INTEGER AS rank
    FROM user_scores
    QUALIFY rank <= 10
),

-- New readers: from their picks to their lists.
first_mentions AS (
    SELECT profile_id, min(pick_no) AS pick_no, title, arg_min(rating, pick_no) AS rating
    FROM reader_profiles
    WHERE title IS NOT NULL AND rating IN (1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    GROUP BY profile_id, title
),
picks AS (SELECT * FROM first_mentions QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY pick_no) <= 5),
title_books AS (
    SELECT title, served_books.*, count(*) OVER (PARTITION BY title) AS edition_count
    FROM served_books
    JOIN books USING (book_id)
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY book_index) = 1
),
resolved_picks AS (SELECT * FROM picks JOIN title_books USING (title)),
taste_values AS (
    SELECT profile_id, (place - 1)::INTEGER AS position, sum(rating * feature) / greatest(sum(rating), 1) AS value,
           sum(rating) AS weight_sum, count(*)::INTEGER AS book_count
    FROM resolved_picks, unnest(features) WITH ORDINALITY AS vector(feature, place)
    GROUP BY profile_id, place
),
profile_lists AS (
    SELECT profile_id, book_id, list_dot_product(taste, traits) AS score,
           row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, book_index)::INTEGER AS rank
    FROM (SELECT profile_id, list(value ORDER BY position) AS taste FROM taste_values GROUP BY ALL)
    CROSS JOIN trained_books
    ANTI JOIN resolved_picks USING (profile_id, book_index)
    QUALIFY rank <= 5
)
