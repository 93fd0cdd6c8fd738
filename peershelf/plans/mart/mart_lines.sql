-- uses: till_lines, item_master, typed_stores
SELECT period_start, store_type, line_id, store_id, receipt_id, item_id, oper_date, qty, amt, loaded_at
FROM till_lines
JOIN item_master USING (item_id)
JOIN typed_stores USING (store_id, line_id)
WHERE rejected_for IS NULL
