-- uses: recommendation_list
WITH in_both_periods AS (
    SELECT store_type, line_id, store_id, stage
    FROM (
        SELECT period_start, store_type, line_id, store_id, 'sales' AS stage FROM sales_mart
        UNION SELECT period_start, store_type, line_id, store_id, 'weights' FROM store_item_tfidf
        UNION SELECT period_start, store_type, line_id, store_id, 'peers' FROM item_predictions
    )
    WHERE period_start IN (DATE '2021-04-01', DATE '2021-04-16')
    GROUP BY ALL
    HAVING count(*) = 2
), reached AS (
    SELECT store_type, line_id, store_id, list(stage) AS stages FROM in_both_periods GROUP BY ALL
), listed AS (
    SELECT store_type, line_id, store_id,
           count(*) FILTER (kind = 'add') AS added, count(*) FILTER (kind = 'keep') AS kept
    FROM recommendation_list
    GROUP BY ALL
)
SELECT store_type, line_id, store_id, s.store_name,
       CASE WHEN list_contains(stages, 'sales') IS NOT TRUE THEN 'no_sales'
            WHEN NOT list_contains(stages, 'weights') THEN 'no_weights'
            WHEN NOT list_contains(stages, 'peers') THEN 'few_peers'
            WHEN l.store_id IS NULL OR l.close_date <= DATE '2021-04-15' THEN 'not_open'
            WHEN intercept IS NULL THEN 'no_model'
            WHEN added IS NULL THEN 'nothing_listed'
            ELSE 'advised' END AS outcome,
       coalesce(added, 0) AS n_add, coalesce(kept, 0) AS n_keep
FROM typed_stores
LEFT JOIN reached USING (store_type, line_id, store_id)
LEFT JOIN store_logit_fit USING (store_type, line_id, store_id)
LEFT JOIN listed USING (store_type, line_id, store_id)
LEFT JOIN store_lifespan l USING (store_id)
LEFT JOIN store_latest s USING (store_id)
