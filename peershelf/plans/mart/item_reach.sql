-- uses: till_lines
SELECT period_start, item_id, count(*) AS n_lines, count(DISTINCT store_id) AS n_stores,
       count(DISTINCT (store_id, oper_date, pos_no, sale_seq)) AS n_receipts
FROM till_lines
WHERE rejected_for IS NULL AND store_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
