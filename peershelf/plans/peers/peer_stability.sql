-- uses: peer_list
SELECT store_type, line_id, store_id,
       count(*) FILTER (earlier) AS n_before, count(*) FILTER (later) AS n_after,
       count(*) FILTER (earlier AND later) AS n_common, count(*) FILTER (earlier AND later) / count(*) AS jaccard
FROM (
    SELECT store_type, line_id, store_id, peer_id,
           bool_or(period_start = DATE '2021-04-01') AS earlier, bool_or(period_start = DATE '2021-04-16') AS later
    FROM peer_list
    GROUP BY ALL
)
WHERE earlier OR later
GROUP BY ALL
