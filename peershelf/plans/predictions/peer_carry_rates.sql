-- uses: item_predictions
WITH sold AS (
    SELECT DISTINCT period_start, store_type, line_id, store_id AS peer_id, item_id
    FROM set_expansion
    WHERE qty IS NOT NULL
)
SELECT period_start, store_type, line_id, store_id, item_id, count(*) AS n_peers, count(sold.item_id) AS n_carrying,
       count(sold.item_id) / count(*) AS peer_carry_rate
FROM item_predictions
JOIN peer_list USING (period_start, store_type, line_id, store_id)
LEFT JOIN sold USING (period_start, store_type, line_id, peer_id, item_id)
GROUP BY ALL
