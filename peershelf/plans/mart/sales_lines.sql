-- uses: till_lines
SELECT period_start, oper_date, store_id, receipt_id, item_id, qty, amt
FROM till_lines
WHERE rejected_for IS NULL AND store_id IS NOT NULL AND item_id IS NOT NULL
