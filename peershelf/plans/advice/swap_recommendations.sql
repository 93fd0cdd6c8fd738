-- uses: weakest_items, swap_candidates
SELECT store_type, line_id, store_id, w.subclass, rank, w.item_id AS out_item_id, c.item_id AS in_item_id,
       w.real_qty AS out_real_qty, w.pred_qty AS out_pred_qty, w.pred_profit AS out_pred_profit,
       c.pred_qty AS in_pred_qty, c.pred_profit AS in_pred_profit,
       coalesce(round(c.pred_profit - w.pred_profit, 4) > 0, false) AS profit_up
FROM weakest_items w
JOIN swap_candidates c USING (store_type, line_id, store_id, rank)
WHERE w.subclass IS NOT DISTINCT FROM c.subclass
  AND round(c.pred_qty - w.pred_qty, 9) > 0.07 AND round(c.pred_qty - w.real_qty, 9) > 0.07
