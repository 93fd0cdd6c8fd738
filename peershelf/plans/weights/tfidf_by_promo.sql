-- uses: item_daily_by_promo
WITH per_type AS (
    SELECT period_start, store_type, count(DISTINCT store_id) AS n_total
    FROM item_daily_by_promo
    WHERE daily_qty <> 0
    GROUP BY ALL
), rarity AS (
    SELECT period_start, store_type, line_id, item_id, ln(max(n_total) / (count(DISTINCT store_id) + 1)) + 0.1 AS idf
    FROM item_daily_by_promo
    JOIN per_type USING (period_start, store_type)
    WHERE daily_qty <> 0
    GROUP BY ALL
), fenced AS (
    SELECT *
    FROM rarity
    WINDOW g AS (PARTITION BY period_start, store_type, line_id)
    QUALIFY idf <= 2.5 * quantile_cont(idf, 0.75) OVER g - 1.5 * quantile_cont(idf, 0.25) OVER g + 1e-9
)
SELECT period_start, store_type, line_id, store_id, item_id, promo, daily_qty, max_daily_qty,
       0.1 + 0.9 * daily_qty / nullif(max_daily_qty, 0) AS tf, idf, tf * idf AS tfidf
FROM (
    SELECT *, max(daily_qty) OVER (PARTITION BY period_start, store_type, line_id, store_id) AS max_daily_qty
    FROM item_daily_by_promo
)
JOIN fenced USING (period_start, store_type, line_id, item_id)
JOIN item_master USING (item_id, line_id)
WHERE coalesce(class_name, '') NOT LIKE '%온라인%'
