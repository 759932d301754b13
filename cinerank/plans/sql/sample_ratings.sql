WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_epoch, ingested_at
  FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
), bucketed AS (
  SELECT user_id::INT AS user_id, movie_id::INT AS movie_id, rating,
         CAST('0x' || substr(md5(concat_ws(':', 'sample', '42', user_id, movie_id)), 1, 8) AS BIGINT) % 10000 AS b_sample,
         CAST('0x' || substr(md5(concat_ws(':', 'split', '42', user_id, movie_id)), 1, 8) AS BIGINT) % 10000 AS b_split
  FROM clean
)
SELECT user_id, movie_id, rating FROM bucketed WHERE b_sample < 500
