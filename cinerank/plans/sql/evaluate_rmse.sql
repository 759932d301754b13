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
), split AS (
  SELECT user_id, movie_id, rating, CASE WHEN b_split < 8000 THEN 'train' ELSE 'test' END AS side
  FROM bucketed WHERE b_sample < 500
),
scored AS (
  SELECT t.rating, list_dot_product(u.features, i.features)::FLOAT::DOUBLE AS p
  FROM split t LEFT JOIN model_user_factors u ON t.user_id = u.id LEFT JOIN model_item_factors i ON t.movie_id = i.id
  WHERE t.side = 'test'
)
SELECT sqrt(avg((rating - p) * (rating - p))) AS rmse, count(p) AS n_scored, count(*) - count(p) AS n_dropped FROM scored
