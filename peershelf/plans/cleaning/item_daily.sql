-- uses: outlier_flags
SELECT *, qty / sale_days AS daily_qty, amt / sale_days AS daily_amt
FROM (
    SELECT period_start, store_type, line_id, store_id, item_id, sale_days, sum(qty) AS qty, sum(amt) AS amt
    FROM outlier_flags
    LEFT JOIN store_sale_days USING (period_start, store_id)
    WHERE kept
    GROUP BY ALL
)
