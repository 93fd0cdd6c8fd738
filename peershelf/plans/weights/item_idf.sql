-- uses: item_daily
WITH selling AS (
    SELECT * FROM item_daily WHERE daily_qty IS DISTINCT FROM 0
), per_group AS (
    SELECT period_start, store_type, line_id, count(DISTINCT store_id) AS n_total FROM selling GROUP BY ALL
), per_item AS (
    SELECT period_start, store_type, line_id, item_id, count(DISTINCT store_id) AS n_stores FROM selling GROUP BY ALL
)
SELECT period_start, store_type, line_id, item_id, n_total, n_stores,
       ln(n_total / (n_stores + 1)) + 0.1 AS idf, n_stores / n_total AS type_carry_rate
FROM per_item
JOIN per_group USING (period_start, store_type, line_id)
