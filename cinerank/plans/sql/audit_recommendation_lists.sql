WITH lists AS (
  WITH ranked AS (
    SELECT u.id AS user_id, i.id AS movie_id, list_dot_product(u.features, i.features)::FLOAT AS score,
           row_number() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features, i.features)::FLOAT DESC, i.id) AS rank
    FROM model_user_factors u, model_item_factors i
  )
  SELECT user_id, rank::INT AS rank, movie_id, score FROM ranked WHERE rank <= 10
)
SELECT user_id, rank, movie_id, score,
  EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = lists.user_id AND r.movie_id = lists.movie_id) AS already_rated,
  EXISTS (SELECT 1 FROM movie_catalog c WHERE c.movie_id = lists.movie_id) AS in_catalog
FROM lists
