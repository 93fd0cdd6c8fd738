-- uses: scored_rows, item_sell_through
WITH carried AS (
    SELECT store_type, line_id, sell_through AS ratio
    FROM scored_rows
    LEFT JOIN item_sell_through USING (store_id, item_id)
    WHERE carried = 1
), scoped AS (
    SELECT *, 'all' AS scope FROM carried
    UNION ALL
    SELECT *, 'below_limit' FROM carried WHERE ratio IS NULL OR ratio < 1.08
)
SELECT * EXCLUDE (sorted),
       (sorted[(n_known + 3) // 4] + sorted[n_known // 4 + 1]) / 2 AS p25,
       (sorted[(n_known + 1) // 2] + sorted[n_known // 2 + 1]) / 2 AS p50,
       (sorted[(3 * n_known + 3) // 4] + sorted[3 * n_known // 4 + 1]) / 2 AS p75
FROM (
    SELECT store_type, line_id, scope, count(*) AS n_rows, count(ratio) AS n_known, avg(ratio) AS mean,
           max(ratio) AS maximum, list(ratio ORDER BY ratio NULLS LAST) AS sorted
    FROM scoped
    GROUP BY ALL
)
