-- uses: item_idf
SELECT period_start, store_type, line_id, n AS n_items,
       (sorted[(n + 3) // 4] + sorted[n // 4 + 1]) / 2 AS q1,
       (sorted[(3 * n + 3) // 4] + sorted[3 * n // 4 + 1]) / 2 AS q3,
       q1_linear, q3_linear,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       len([idf FOR idf IN sorted IF idf > upper_fence + 1e-9]) AS n_dropped
FROM (
    SELECT period_start, store_type, line_id, count(*) AS n, list(idf ORDER BY idf) AS sorted,
           quantile_cont(idf, 0.25) AS q1_linear, quantile_cont(idf, 0.75) AS q3_linear
    FROM item_idf
    GROUP BY ALL
)
