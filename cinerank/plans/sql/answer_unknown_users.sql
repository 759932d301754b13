WITH parsed AS (
  SELECT request_id, coalesce(k, 6) AS k_used, trim(user_input, ' ' || chr(9)) AS s FROM rec_requests
),
requests AS (
  SELECT request_id, k_used, TRY_CAST(s AS HUGEINT) AS user_id FROM parsed
  WHERE regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS HUGEINT) BETWEEN -2147483648 AND 2147483647 AND k_used >= 1
    AND TRY_CAST(s AS HUGEINT) NOT IN (SELECT id FROM model_user_factors)
),
votes AS (
  SELECT user_id, movie_id, rating FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND rated_epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, ingested_at DESC, rating DESC) = 1
),
likes AS (
  SELECT c.movie_id, c.title, c.genres, count(*) AS n_likes
  FROM votes v JOIN movie_catalog c ON c.movie_id = v.movie_id WHERE v.rating >= 4 GROUP BY ALL
),
ranked AS (
  SELECT u.user_id, l.*, row_number() OVER (PARTITION BY u.user_id ORDER BY l.n_likes DESC, l.movie_id) AS rank
  FROM (SELECT DISTINCT user_id FROM requests) u CROSS JOIN likes l
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id AND r.movie_id = l.movie_id)
)
SELECT q.request_id, q.user_id::BIGINT AS user_id, r.rank::INT AS rank, r.movie_id, r.n_likes, r.title, r.genres
FROM requests q JOIN ranked r ON r.user_id = q.user_id AND r.rank <= q.k_used
