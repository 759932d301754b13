WITH users AS (SELECT 1::BIGINT AS user_id), candidates AS (
  SELECT DISTINCT c.movie_id FROM movie_catalog c JOIN model_item_factors i ON c.movie_id = i.id
),
unseen AS (
  SELECT u.id AS user_id, m.movie_id, list_dot_product(u.features, i.features)::FLOAT AS score
  FROM model_user_factors u JOIN users q ON u.id = q.user_id
  CROSS JOIN candidates m JOIN model_item_factors i ON i.id = m.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.id AND r.movie_id = m.movie_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM unseen
),
recs AS (
  SELECT r.user_id, r.rank::INT AS rank, r.movie_id, r.score, c.title, c.genres
  FROM ranked r JOIN movie_catalog c ON r.movie_id = c.movie_id WHERE r.rank <= 10
)
SELECT * FROM recs
