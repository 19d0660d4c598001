SELECT rating, count(*) AS rating_count, count(prediction) AS scored_count,
       sqrt(avg((rating - prediction) ** 2)) AS rmse, avg(prediction) AS mean_prediction
FROM predictions
GROUP BY ROLLUP (rating)
