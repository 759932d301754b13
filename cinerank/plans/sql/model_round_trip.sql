SELECT 'user' AS side, id::INT AS id, features FROM model_user_factors
UNION ALL
SELECT 'movie' AS side, id::INT AS id, features FROM model_item_factors
