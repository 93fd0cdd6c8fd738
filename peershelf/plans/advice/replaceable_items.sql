-- uses: weakest_items, candidate_limits
SELECT w.*, max_pred_qty
FROM weakest_items w
JOIN candidate_limits c USING (store_type, line_id, store_id)
WHERE w.subclass IS NOT DISTINCT FROM c.subclass
  AND round(pred_qty, 9) <= round(max_pred_qty, 9) AND round(real_qty, 9) <= round(max_pred_qty, 9)
