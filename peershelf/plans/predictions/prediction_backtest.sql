-- uses: item_predictions, next_period_sales
SELECT period_start, store_type, line_id, carried, count(*) AS n_predicted, count(target_qty) AS n_matched,
       round(sqrt(avg((pred_qty - target_qty) ** 2)), 9) AS rmse,
       round(avg(abs(pred_qty - target_qty)), 9) AS mae,
       round(sqrt(avg((real_qty - target_qty) ** 2)), 9) AS naive_rmse
FROM item_predictions
LEFT JOIN next_period_sales USING (period_start, store_type, line_id, store_id, item_id)
GROUP BY ALL
