-- uses: training_set
SELECT * EXCLUDE (period_start)
FROM item_predictions
SEMI JOIN (FROM training_set WHERE period_start = DATE '2021-04-01') USING (store_type, line_id, store_id)
WHERE period_start = DATE '2021-04-16'
