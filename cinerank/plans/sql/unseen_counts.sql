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
),
listed AS (SELECT DISTINCT movie_id, movie_id IN (SELECT id FROM model_item_factors) AS has_factor FROM movie_catalog),
seen AS (
  SELECT s.user_id, count(*) AS n_seen, count(*) FILTER (WHERE l.has_factor) AS n_seen_scorable
  FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE movie_id IS NOT NULL) s
  JOIN listed l ON s.movie_id = l.movie_id
  GROUP BY s.user_id
)
SELECT q.user_id, coalesce(n_seen, 0) AS n_seen_listed,
       (SELECT count(*) FROM listed) - coalesce(n_seen, 0) AS n_unseen,
       (SELECT count(*) FILTER (WHERE has_factor) FROM listed) - coalesce(n_seen_scorable, 0) AS n_unseen_scorable
FROM requested q LEFT JOIN seen s ON q.user_id = s.user_id
