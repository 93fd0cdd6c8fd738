-- uses: scored_rows, price_latest
SELECT store_type, line_id, store_id, s.item_id, subclass, row_number() OVER shelf::INT AS rank,
       pred_qty, real_qty, margin * pred_qty AS pred_profit
FROM scored_rows s
LEFT JOIN store_latest r USING (store_id)
LEFT JOIN price_latest p ON p.item_id = s.item_id AND p.region_id IS NOT DISTINCT FROM r.region_id
WHERE carried = 1
WINDOW shelf AS (
    PARTITION BY store_type, line_id, store_id, subclass ORDER BY real_qty, margin * pred_qty NULLS FIRST, s.item_id
)
