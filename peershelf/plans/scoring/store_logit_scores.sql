-- uses: scored_rows, store_logit_fit, item_status_latest
SELECT store_type, line_id, store_id, item_id, subclass, organize_kind, pred_tfidf, pred_qty, carried, real_qty,
       1 / (1 + exp(least(-(intercept + b_tfidf * pred_tfidf + b_qty * pred_qty), 700))) AS probability,
       (round(probability, 6) > 0.5)::INT AS predicted
FROM scored_rows
JOIN store_logit_fit USING (store_type, line_id, store_id)
LEFT JOIN item_status_latest USING (item_id)
