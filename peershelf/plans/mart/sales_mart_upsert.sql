-- uses: sales_mart
WITH early_rows AS (
    SELECT period_start, store_type, line_id, store_id, receipt_id, item_id, sum(qty) AS qty, sum(amt) AS amt
    FROM mart_lines
    WHERE loaded_at < TIMESTAMP '2021-05-01'
    GROUP BY ALL
), early_days AS (
    SELECT period_start, store_id, count(DISTINCT oper_date) AS sale_days
    FROM till_headers
    WHERE loaded_at < TIMESTAMP '2021-05-01'
    GROUP BY ALL
)
SELECT m.*,
       CASE WHEN e.receipt_id IS NULL THEN 'inserted'
            WHEN m.sale_days IS DISTINCT FROM d.sale_days
              OR (m.qty IS NULL) <> (e.qty IS NULL) OR abs(m.qty - e.qty) >= 1e-6
              OR (m.amt IS NULL) <> (e.amt IS NULL) OR abs(m.amt - e.amt) >= 1e-6 THEN 'updated'
            ELSE 'unchanged' END AS status
FROM sales_mart m
LEFT JOIN early_rows e USING (period_start, store_type, line_id, store_id, receipt_id, item_id)
LEFT JOIN early_days d USING (period_start, store_id)
