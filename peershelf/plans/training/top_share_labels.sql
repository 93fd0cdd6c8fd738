-- uses: item_daily
SELECT period_start, store_type, line_id, store_id, item_id, daily_qty,
       CASE WHEN sale_days IS NOT NULL
            THEN round(sum(qty) OVER (s ORDER BY qty DESC, item_id) / nullif(sum(qty) OVER s, 0), 9)
       END AS running_share,
       coalesce(running_share <= 0.8, true)::INT AS label
FROM item_daily
WINDOW s AS (PARTITION BY period_start, store_type, line_id, store_id)
