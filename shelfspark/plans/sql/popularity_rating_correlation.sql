SELECT count(*) AS book_count,
       nullif(corr(x, y), 'NaN') AS pearson,
       nullif(corr(x_rank, y_rank), 'NaN') AS spearman
FROM (SELECT x, y,
             rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
      FROM (SELECT review_count AS x, round(mean_rating, 12) AS y FROM reviewed_books))
