-- uses: training_set
-- Newton's method. Each step solves for the two weights around the curvature-weighted means (mx, mq), and is
-- shortened so that no row's score moves towards zero by much more than it is away from it.
WITH RECURSIVE examples AS (
    SELECT {'store_type': store_type, 'line_id': line_id, 'store_id': store_id} AS store,
           pred_tfidf AS x, pred_qty AS q, label
    FROM training_set
    WHERE period_start = DATE '2021-04-01'
), path AS (
    SELECT DISTINCT store, 0 AS step, 0::DOUBLE AS b0, 0::DOUBLE AS bx, 0::DOUBLE AS bq FROM examples
    UNION ALL (
        WITH fitted AS (
            SELECT *, (2 * label - 1) * (b0 + bx * x + bq * q) AS margin,
                   1 / (1 + exp(least(margin, 700))) AS miss, miss * (1 - miss) AS w, (2 * label - 1) * miss AS r
            FROM path
            JOIN examples USING (store)
            WHERE step < 120
        ), centred AS (
            SELECT *, sum(w * x) OVER s / sum(w) OVER s AS mx, sum(w * q) OVER s / sum(w) OVER s AS mq
            FROM fitted
            WINDOW s AS (PARTITION BY store)
        ), solved AS (
            SELECT *,
                   sum(w * (x - mx) ** 2) OVER s + 1e-6 AS hxx, sum(w * (q - mq) ** 2) OVER s + 1e-6 AS hqq,
                   sum(w * (x - mx) * (q - mq)) OVER s AS hxq,
                   sum(r * (x - mx)) OVER s - 1e-6 * bx AS gx, sum(r * (q - mq)) OVER s - 1e-6 * bq AS gq,
                   (hqq * gx - hxq * gq) / (hxx * hqq - hxq * hxq) AS dx,
                   (hxx * gq - hxq * gx) / (hxx * hqq - hxq * hxq) AS dq,
                   sum(r) OVER s / sum(w) OVER s - dx * mx - dq * mq AS d0
            FROM centred
            WINDOW s AS (PARTITION BY store)
        )
        SELECT store, step + 1, b0 + d0 / brake, bx + dx / brake, bq + dq / brake
        FROM (
            SELECT store, step, b0, bx, bq, d0, dx, dq,
                   greatest(1, max((1 - 2 * label) * (d0 + dx * x + dq * q) / (2 + greatest(margin, 0) / 2))) AS brake
            FROM solved
            GROUP BY ALL
        )
    )
)
SELECT unnest(store), n_rows, n_top, b0 AS intercept, bx AS b_tfidf, bq AS b_qty
FROM path
JOIN (SELECT store, count(*) AS n_rows, sum(label)::BIGINT AS n_top FROM examples GROUP BY store) USING (store)
WHERE step = 120
