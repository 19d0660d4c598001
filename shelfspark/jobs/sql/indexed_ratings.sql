SELECT user_id, book_id,
       dense_rank() OVER (ORDER BY user_ratings DESC, user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY book_ratings DESC, book_id) - 1 AS book_index,
       rating::FLOAT AS rating
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS user_ratings,
             count(*) OVER (PARTITION BY book_id) AS book_ratings
      FROM ratings)
