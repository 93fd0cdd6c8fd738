-- uses: store_logit_scores
SELECT store_type, line_id, store_id, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (predicted > label) AS n_false_positive, count(*) FILTER (predicted < label) AS n_false_negative,
       avg((predicted = label)::INT) AS accuracy
FROM store_logit_scores
JOIN next_period_sales USING (store_type, line_id, store_id, item_id)
WHERE period_start = DATE '2021-04-16'
GROUP BY ALL
