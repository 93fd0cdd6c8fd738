-- uses: set_expansion
SELECT *, NOT qty_out AND NOT amt_out AS kept
FROM (
    SELECT * EXCLUDE (region_id, item_name, sale_days),
           qty IS NULL OR count(qty) OVER g < 2
               OR abs(qty - avg(qty) OVER g) > 2 * stddev_samp(qty) OVER g + 1e-6 AS qty_out,
           amt IS NULL OR count(amt) OVER g < 2
               OR abs(amt - avg(amt) OVER g) > 2 * stddev_samp(amt) OVER g + 1e-6 AS amt_out
    FROM set_expansion
    WINDOW g AS (PARTITION BY period_start, store_type, line_id, store_id, class_id, promo)
)
