WITH span AS (
    SELECT min(review_length) - if(min(review_length) = max(review_length), 0.5, 0) AS low,
           greatest(max(review_length) - min(review_length), 1) AS width
    FROM measured_reviews
)
SELECT bin::INTEGER AS bin, low + bin * width / 30 AS lower_bound, low + (bin + 1) * width / 30 AS upper_bound,
       count(*) FILTER ((review_length - low) * 30 >= bin * width
                        AND ((review_length - low) * 30 < (bin + 1) * width OR bin = 29)) AS review_count
FROM measured_reviews, span, range(30) AS bins(bin)
GROUP BY bins.bin, low, width
