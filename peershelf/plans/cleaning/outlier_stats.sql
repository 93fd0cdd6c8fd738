-- uses: set_expansion
SELECT period_start, store_type, line_id, store_id, class_id, promo, n_rows,
       list_avg(q) AS qty_mean, list_stddev_samp(q) AS qty_sd,
       (q[(len(q) + 3) // 4] + q[len(q) // 4 + 1]) / 2 AS qty_q1,
       (q[(3 * len(q) + 3) // 4] + q[3 * len(q) // 4 + 1]) / 2 AS qty_q3,
       list_avg(a) AS amt_mean, list_stddev_samp(a) AS amt_sd,
       (a[(len(a) + 3) // 4] + a[len(a) // 4 + 1]) / 2 AS amt_q1,
       (a[(3 * len(a) + 3) // 4] + a[3 * len(a) // 4 + 1]) / 2 AS amt_q3
FROM (
    SELECT period_start, store_type, line_id, store_id, class_id, promo, count(*) AS n_rows,
           list(qty ORDER BY qty) FILTER (qty IS NOT NULL) AS q,
           list(amt ORDER BY amt) FILTER (amt IS NOT NULL) AS a
    FROM set_expansion
    GROUP BY ALL
)
