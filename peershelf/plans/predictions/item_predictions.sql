-- uses: peer_list
SELECT period_start, store_type, line_id, store_id, item_id, threshold, store_name, line_name, class_id, class_name,
       subclass, item_name, pred_tfidf, pred_qty, carried, real_tfidf, real_qty
FROM threshold_predictions
SEMI JOIN peer_list USING (period_start, store_type, line_id, store_id, threshold)
JOIN item_master USING (item_id, line_id)
LEFT JOIN store_latest USING (store_id)
