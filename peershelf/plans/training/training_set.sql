-- uses: single_label_stores
SELECT period_start, store_type, line_id, store_id, item_id, store_name, class_name, item_name,
       l.pred_tfidf, l.pred_qty, l.carried, l.real_tfidf, l.real_qty, label, target_qty
FROM labelled_set l
JOIN item_predictions USING (period_start, store_type, line_id, store_id, item_id)
ANTI JOIN single_label_stores USING (period_start, store_type, line_id, store_id)
