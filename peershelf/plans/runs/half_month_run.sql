-- uses: recommendation_list
SELECT store_type, line_id, n_mart_rows,
       (SELECT threshold FROM threshold_choice t
        WHERE (t.store_type, t.line_id) = own AND period_start = DATE '2021-04-01') AS train_threshold,
       (SELECT threshold FROM threshold_choice t
        WHERE (t.store_type, t.line_id) = own AND period_start = DATE '2021-04-16') AS score_threshold,
       (SELECT count(*) FROM training_set t
        WHERE (t.store_type, t.line_id) = own AND period_start = DATE '2021-04-01') AS n_training_rows,
       (SELECT count(*) FROM store_logit_fit t WHERE (t.store_type, t.line_id) = own) AS n_models,
       (SELECT count(*) FROM store_logit_scores t WHERE (t.store_type, t.line_id) = own) AS n_scored,
       (SELECT count(*) FROM swap_recommendations t WHERE (t.store_type, t.line_id) = own) AS n_swaps,
       (SELECT count(*) FROM best_items t WHERE (t.store_type, t.line_id) = own) AS n_best
FROM (
    SELECT store_type, line_id, (store_type, line_id) AS own, count(*) AS n_mart_rows
    FROM sales_mart
    WHERE period_start IN (DATE '2021-04-01', DATE '2021-04-16')
    GROUP BY store_type, line_id
)
