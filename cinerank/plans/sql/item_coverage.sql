SELECT coalesce(c.movie_id, f.id) AS movie_id, c.movie_id IS NOT NULL AS in_catalog, f.id IS NOT NULL AS has_factor
FROM movie_catalog c FULL OUTER JOIN model_item_factors f ON c.movie_id = f.id
