WITH t AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM title_searches),
h AS (
  SELECT *, json_type(j) = 'OBJECT' AS parsed,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY' THEN json_array_length(j, '$.results') END AS n_hits,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY'
                   AND json_type(json_extract(j, '$.results[0]')) = 'OBJECT' THEN json_extract(j, '$.results[0]') END AS hit
  FROM t
)
SELECT search_id, query_title, http_status, coalesce(parsed, false) AS parsed, n_hits::INT AS n_hits,
       json_extract_string(hit, '$.poster_path') AS poster_path,
       TRY_CAST(json_extract_string(hit, '$.vote_average') AS DOUBLE) AS vote_average,
       json_extract_string(hit, '$.overview') AS overview
FROM h
