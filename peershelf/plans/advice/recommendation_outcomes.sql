-- uses: recommendation_list
SELECT store_type, line_id, kind, count(*) AS n_listed, count(label) AS n_sold, count(*) FILTER (label = 1) AS n_top,
       sum(pred_qty) FILTER (target_qty IS NOT NULL) AS pred_qty, sum(target_qty) AS next_qty
FROM recommendation_list
LEFT JOIN (FROM next_period_sales WHERE period_start = DATE '2021-04-16') USING (store_type, line_id, store_id, item_id)
GROUP BY ALL
