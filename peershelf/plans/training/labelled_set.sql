-- uses: scoring_set, next_period_sales, store_lifespan
SELECT period_start, store_type, line_id, store_id, item_id, pred_tfidf, pred_qty, carried, real_tfidf, real_qty,
       peer_carry_rate, type_carry_rate, label, target_qty
FROM scoring_set
JOIN next_period_sales USING (period_start, store_type, line_id, store_id, item_id)
JOIN store_lifespan USING (store_id)
WHERE close_date IS NULL OR close_date > if(day(period_start) = 1, period_start + 14, last_day(period_start))
