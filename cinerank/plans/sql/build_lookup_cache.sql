WITH cache AS (
  SELECT query_title, search_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY query_title ORDER BY fetched_at DESC, search_id DESC) AS rn
    FROM title_searches WHERE http_status = 200 AND body IS NOT NULL) WHERE rn = 1
)
SELECT query_title, search_id, fetched_at, body FROM cache
