-- uses: item_predictions
WITH sizes AS (
    SELECT period_start, store_type, line_id, count(DISTINCT store_id) AS n_stores, count(DISTINCT item_id) AS n_items
    FROM store_item_tfidf
    GROUP BY ALL
)
SELECT period_start, store_type, line_id, n_stores, n_items, c.threshold, qty_rmse,
       count(DISTINCT store_id) AS n_eligible, count(item_id) AS n_predictions
FROM sizes
LEFT JOIN threshold_choice c USING (period_start, store_type, line_id)
LEFT JOIN item_predictions USING (period_start, store_type, line_id)
GROUP BY ALL
