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
), ranked AS (
  SELECT u.id AS user_id, i.id AS movie_id, list_dot_product(u.features, i.features)::FLOAT AS score,
         row_number() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features, i.features)::FLOAT DESC, i.id) AS rank
  FROM model_user_factors u JOIN requested q ON u.id = q.user_id, model_item_factors i
)
SELECT user_id, rank::INT AS rank, movie_id, score FROM ranked WHERE rank <= 6
