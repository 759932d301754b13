WITH parsed AS (
  SELECT request_id, k,
         trim(user_input, ' ' || chr(9)) AS s
  FROM rec_requests
),
validated AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(s, '[+-]?[0-9]+')
               AND length(coalesce(nullif(ltrim(regexp_replace(s, '^[+-]', ''), '0'), ''), '0')) <= 10
               AND CAST(coalesce(nullif(ltrim(regexp_replace(s, '^[+-]', ''), '0'), ''), '0') AS BIGINT)
                   * (CASE WHEN s LIKE '-%' THEN -1 ELSE 1 END) BETWEEN -2147483648 AND 2147483647
              THEN (CAST(coalesce(nullif(ltrim(regexp_replace(s, '^[+-]', ''), '0'), ''), '0') AS BIGINT)
                   * (CASE WHEN s LIKE '-%' THEN -1 ELSE 1 END))::INT
         END AS user_id,
         coalesce(k, 6) AS k_used
  FROM parsed
),
requested AS (
  SELECT DISTINCT user_id::BIGINT AS user_id FROM validated WHERE user_id IS NOT NULL AND k_used >= 1
), users AS (SELECT user_id FROM requested), candidates AS (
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
),
votes AS (
  SELECT user_id, movie_id, rating FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND rated_epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, ingested_at DESC, rating DESC) = 1
),
vectors AS (
  SELECT id, features::DOUBLE[] AS v FROM model_item_factors WHERE list_dot_product(features::DOUBLE[], features::DOUBLE[]) > 0
),
reasons AS (
  SELECT r.user_id, r.movie_id, c.movie_id AS liked_movie_id, c.title AS liked_title, list_cosine_similarity(a.v, b.v) AS similarity
  FROM recs r JOIN vectors a ON a.id = r.movie_id JOIN votes l ON l.user_id = r.user_id AND l.rating >= 4
  JOIN vectors b ON b.id = l.movie_id JOIN movie_catalog c ON c.movie_id = l.movie_id
  QUALIFY row_number() OVER (PARTITION BY r.user_id, r.movie_id ORDER BY round(similarity, 12) DESC, c.movie_id) = 1
)
SELECT r.user_id, r.rank, r.movie_id, r.title, e.liked_movie_id, e.liked_title, e.similarity
FROM recs r LEFT JOIN reasons e ON e.user_id = r.user_id AND e.movie_id = r.movie_id
