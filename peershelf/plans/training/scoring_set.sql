-- uses: peer_carry_rates
SELECT period_start, store_type, line_id, store_id, item_id, threshold, store_name, class_name, item_name,
       pred_tfidf, pred_qty, carried, real_tfidf, real_qty, n_peers, peer_carry_rate, type_carry_rate
FROM item_predictions
JOIN peer_carry_rates USING (period_start, store_type, line_id, store_id, item_id)
JOIN item_idf USING (period_start, store_type, line_id, item_id)
