SELECT strftime(added_at, '%Y-%m') AS month, count(*) AS rating_count, count(prediction) AS scored_count,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM predictions
WHERE added_at IS NOT NULL
GROUP BY ALL
