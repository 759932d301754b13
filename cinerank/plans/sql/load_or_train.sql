SELECT false AS trained_now, 10 AS rank, (SELECT count(*) FROM model_user_factors) AS n_user_factors,
       (SELECT count(*) FROM model_item_factors) AS n_item_factors
