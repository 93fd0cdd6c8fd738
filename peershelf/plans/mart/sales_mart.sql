-- uses: mart_lines, store_sale_days
SELECT *, qty / sale_days AS daily_qty, amt / sale_days AS daily_amt
FROM (
    SELECT period_start, store_type, line_id, store_id, receipt_id, item_id, sale_days, sum(qty) AS qty, sum(amt) AS amt
    FROM mart_lines
    LEFT JOIN store_sale_days USING (period_start, store_id)
    GROUP BY ALL
)
