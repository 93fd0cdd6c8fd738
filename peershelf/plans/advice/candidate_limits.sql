-- uses: swap_candidates
SELECT store_type, line_id, store_id, subclass, count(*) AS n_candidates, max(pred_qty) AS max_pred_qty,
       max(count(*)) OVER (PARTITION BY store_type, line_id) AS n_most
FROM swap_candidates
GROUP BY store_type, line_id, store_id, subclass
