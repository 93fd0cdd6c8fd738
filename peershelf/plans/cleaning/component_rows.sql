-- uses: sales_mart, store_latest
WITH recipes AS (
    SELECT trim(item_id, ' ') AS item_id, nullif(trim(region_id, ' '), '') AS region_id,
           trim(component_id, ' ') AS component_id, max(factor) AS factor
    FROM set_components
    WHERE trim(component_id, ' ') <> '' AND factor >= 1
    GROUP BY 1, 2, 3
)
SELECT period_start, store_type, line_id, store_id, receipt_id, m.item_id AS sold_item_id,
       coalesce(component_id, m.item_id) AS item_id, s.region_id, component_id IS NOT NULL AS from_set, sale_days,
       if(component_id IS NULL, qty, qty * factor) AS qty, amt
FROM sales_mart m
LEFT JOIN store_latest s USING (store_id)
LEFT JOIN recipes r ON r.item_id = m.item_id AND r.region_id IS NOT DISTINCT FROM s.region_id
