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
), cache AS (
  SELECT query_title, search_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY query_title ORDER BY fetched_at DESC, search_id DESC) AS rn
    FROM title_searches WHERE http_status = 200 AND body IS NOT NULL) WHERE rn = 1
), hits AS (
  SELECT query_title,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY'
                   AND json_type(json_extract(j, '$.results[0]')) = 'OBJECT'
              THEN json_extract(j, '$.results[0]') END AS hit
  FROM (SELECT query_title, CASE WHEN json_valid(body) THEN body END AS j FROM cache)
),
details AS (
  SELECT query_title,
         CASE WHEN coalesce(json_extract_string(hit, '$.poster_path'), '') <> ''
              THEN 'https://image.tmdb.org/t/p/w500' || json_extract_string(hit, '$.poster_path')
              ELSE 'https://via.placeholder.com/500x750?text=Sin+Imagen' END AS poster_url,
         CASE WHEN hit IS NULL THEN 'N/A'
              WHEN NOT json_exists(hit, '$.vote_average') THEN '⭐ N/A'
              WHEN json_type(hit, '$.vote_average') = 'NULL' THEN '⭐ None'
              ELSE '⭐ ' || json_extract(hit, '$.vote_average')::VARCHAR END AS vote_label,
         CASE WHEN hit IS NULL THEN 'Sin descripción disponible.'
              WHEN NOT json_exists(hit, '$.overview') THEN 'Sin descripción.'
              WHEN json_type(hit, '$.overview') = 'NULL' THEN 'Sin descripción disponible.'
              WHEN length(json_extract_string(hit, '$.overview')) > 120
                THEN substr(json_extract_string(hit, '$.overview'), 1, 120) || '...'
              ELSE json_extract_string(hit, '$.overview') END AS synopsis
  FROM hits
)
SELECT r.*, coalesce(d.poster_url, 'https://via.placeholder.com/500x750?text=Sin+Imagen') AS poster_url,
       coalesce(d.vote_label, 'N/A') AS vote_label, coalesce(d.synopsis, 'Sin descripción disponible.') AS synopsis
FROM recs r LEFT JOIN details d ON d.query_title = CASE WHEN strpos(r.title, ' (') > 0 THEN substr(r.title, 1, strpos(r.title, ' (') - 1) ELSE r.title END
