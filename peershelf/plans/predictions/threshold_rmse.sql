-- uses: threshold_predictions
SELECT *, round(1 - lag(qty_rmse) OVER rising / nullif(qty_rmse, 0), 9) AS beta
FROM (
    SELECT period_start, store_type, line_id, threshold, count(*) AS n_rows,
           round(sqrt(avg((pred_tfidf - real_tfidf) ** 2)), 12) AS tfidf_rmse,
           round(sqrt(avg((pred_qty - real_qty) ** 2)), 12) AS qty_rmse
    FROM threshold_predictions
    WHERE carried = 1
    GROUP BY ALL
)
WINDOW rising AS (PARTITION BY period_start, store_type, line_id ORDER BY threshold)
