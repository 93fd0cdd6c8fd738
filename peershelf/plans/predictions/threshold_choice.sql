-- uses: threshold_rmse
SELECT period_start, store_type, line_id, threshold, qty_rmse, tfidf_rmse
FROM threshold_rmse
WINDOW g AS (PARTITION BY period_start, store_type, line_id)
QUALIFY threshold = coalesce(min(threshold) FILTER (beta > 0) OVER g - 1, max(threshold) OVER g)
