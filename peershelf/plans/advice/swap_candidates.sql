-- uses: store_logit_scores, price_latest, item_carry_rate, target_market_items
SELECT store_type, line_id, store_id, s.item_id, subclass, row_number() OVER shelf::INT AS rank,
       pred_qty, margin * pred_qty AS pred_profit, carry_rate
FROM store_logit_scores s
JOIN item_carry_rate USING (store_type, line_id, item_id)
LEFT JOIN store_latest r USING (store_id)
JOIN price_latest p ON p.item_id = s.item_id AND p.region_id IS NOT DISTINCT FROM r.region_id
WHERE predicted = 1 AND carried = 0 AND carry_rate >= 0.1
  AND s.item_id NOT IN (SELECT item_id FROM item_status_latest WHERE is_new)
  AND s.item_id NOT IN (SELECT item_id FROM target_market_items)
WINDOW shelf AS (PARTITION BY store_type, line_id, store_id, subclass ORDER BY pred_qty DESC, s.item_id)
