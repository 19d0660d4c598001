WITH readers AS (
    SELECT count(*) AS liked, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (SELECT DISTINCT user_id, book_id FROM predictions WHERE rating >= 4 AND prediction IS NOT NULL)
    LEFT JOIN user_lists USING (user_id, book_id)
    GROUP BY user_id
)
SELECT count(*) AS user_count, avg(hits / 10) AS precision_at_10, avg(hits / liked) AS recall_at_10,
       avg((hits > 0)::INTEGER) AS hit_rate,
       avg(gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(liked, 10))])) AS ndcg_at_10
FROM readers
