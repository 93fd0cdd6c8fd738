-- uses: outlier_flags_capped
SELECT *, qty / sale_days AS daily_qty, amt / sale_days AS daily_amt
FROM (
    SELECT period_start, store_type, line_id, store_id, item_id, promo, sale_days,
           coalesce(sum(qty), 0) AS qty, coalesce(sum(amt), 0) AS amt
    FROM outlier_flags_capped
    JOIN store_sale_days USING (period_start, store_id)
    WHERE kept
    GROUP BY ALL
)
