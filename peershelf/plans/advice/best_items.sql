-- uses: store_logit_scores
WITH per_store AS (
    SELECT store_type, line_id, store_id, count(*) AS n, list(pred_qty ORDER BY pred_qty) AS sorted
    FROM store_logit_scores
    WHERE carried = 1
    GROUP BY ALL
)
SELECT store_type, line_id, store_id, item_id, pred_qty, real_qty,
       (sorted[(3 * n + 3) // 4] + sorted[3 * n // 4 + 1]) / 2 AS q3
FROM store_logit_scores
JOIN per_store USING (store_type, line_id, store_id)
WHERE carried = 1 AND predicted = 1 AND pred_qty > q3
