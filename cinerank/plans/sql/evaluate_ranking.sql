WITH votes AS (
  SELECT user_id, movie_id, rating,
         ('0x' || substr(md5('split:42:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 10000 >= 8000 AS test
  FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
),
liked AS (
  SELECT DISTINCT user_id, movie_id FROM votes
  WHERE test AND rating >= 4 AND user_id IN (SELECT id FROM model_user_factors)
),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
scores AS (
  SELECT u.user_id, i.id AS movie_id, list_inner_product(f.features::DOUBLE[], i.features::DOUBLE[]) AS score
  FROM users u JOIN model_user_factors f ON f.id = u.user_id CROSS JOIN model_item_factors i
  WHERE i.id IN (SELECT movie_id FROM movie_catalog)
    AND NOT EXISTS (FROM votes v WHERE NOT v.test AND v.user_id = u.user_id AND v.movie_id = i.id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scores),
hits AS (
  SELECT user_id, count(*) AS n_hits, sum(1 / log2(rank + 1)) AS gain
  FROM ranked JOIN liked USING (user_id, movie_id) WHERE rank <= 10 GROUP BY user_id
)
SELECT count(*) AS n_users, avg(coalesce(n_hits, 0) / 10) AS precision_at_10, avg(coalesce(n_hits, 0) / n_liked) AS recall_at_10,
       avg(coalesce(gain, 0) / (SELECT sum(1 / log2(r + 1)) FROM range(1, 11) t(r) WHERE r <= n_liked)) AS ndcg_at_10
FROM users LEFT JOIN hits USING (user_id)
