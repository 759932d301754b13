WITH cache AS (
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
SELECT query_title, poster_url, vote_label, synopsis FROM details
