WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_epoch, ingested_at
  FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
)
SELECT user_id::INT AS user_id, movie_id::INT AS movie_id, rating, to_timestamp(rated_epoch) AS rated_at, ingested_at
FROM clean
