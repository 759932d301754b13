WITH pairs AS (
  SELECT c.movie_id, u.id AS user_id, list_dot_product(u.features, i.features)::FLOAT AS score
  FROM (SELECT DISTINCT movie_id FROM movie_catalog) c JOIN model_item_factors i ON i.id = c.movie_id
  CROSS JOIN model_user_factors u
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.id AND r.movie_id = c.movie_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS rank FROM pairs
)
SELECT r.movie_id, r.rank::INT AS rank, r.user_id, r.score, c.title
FROM ranked r JOIN movie_catalog c ON c.movie_id = r.movie_id WHERE r.rank <= 10
