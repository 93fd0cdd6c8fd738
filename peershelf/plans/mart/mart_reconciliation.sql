-- uses: till_lines, item_master, typed_stores
SELECT period_start,
       CASE WHEN rejected_for IS NOT NULL THEN rejected_for
            WHEN i.item_id IS NULL THEN 'unknown_item'
            WHEN t.store_id IS NULL THEN 'untyped'
            ELSE 'in_mart' END AS outcome,
       count(*) AS n_lines, sum(qty) AS qty
FROM till_lines
LEFT JOIN item_master i USING (item_id)
LEFT JOIN (SELECT DISTINCT store_id, line_id FROM typed_stores) t USING (store_id, line_id)
GROUP BY ALL
