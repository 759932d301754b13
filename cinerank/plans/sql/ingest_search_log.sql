SELECT search_id, query_title, fetched_at, http_status, body FROM title_searches
