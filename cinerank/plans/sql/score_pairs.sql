WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_epoch, ingested_at
  FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
)
SELECT c.user_id::INT AS user_id, c.movie_id::INT AS movie_id, c.rating,
       list_dot_product(u.features, i.features)::FLOAT AS prediction
FROM clean c JOIN model_user_factors u ON c.user_id = u.id JOIN model_item_factors i ON c.movie_id = i.id
