-- uses: weakest_items, swap_candidates
WITH outgoing AS (
    SELECT w.* REPLACE (row_number() OVER shelf::INT AS rank), class_name
    FROM weakest_items w
    JOIN item_master USING (item_id, line_id)
    WINDOW shelf AS (
        PARTITION BY store_type, line_id, store_id, class_name ORDER BY real_qty, pred_profit NULLS FIRST, item_id
    )
), incoming AS (
    SELECT c.* REPLACE (row_number() OVER shelf::INT AS rank), class_name
    FROM swap_candidates c
    JOIN item_master USING (item_id, line_id)
    WINDOW shelf AS (PARTITION BY store_type, line_id, store_id, class_name ORDER BY pred_qty DESC, item_id)
)
SELECT store_type, line_id, store_id, w.class_name, rank, w.item_id AS out_item_id, c.item_id AS in_item_id,
       w.real_qty AS out_real_qty, w.pred_qty AS out_pred_qty, w.pred_profit AS out_pred_profit,
       c.pred_qty AS in_pred_qty, c.pred_profit AS in_pred_profit,
       coalesce(round(c.pred_profit - w.pred_profit, 4) > 0, false) AS profit_up
FROM outgoing w
JOIN incoming c USING (store_type, line_id, store_id, rank)
WHERE w.class_name IS NOT DISTINCT FROM c.class_name
  AND round(c.pred_qty - w.pred_qty, 9) > 0.07 AND round(c.pred_qty - w.real_qty, 9) > 0.07
