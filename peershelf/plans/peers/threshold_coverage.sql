-- uses: threshold_peers
WITH per_store AS (
    SELECT period_start, store_type, line_id, threshold, store_id, count(peer_id) AS n_peers
    FROM (
        SELECT DISTINCT period_start, store_type, line_id, store_id, unnest(range(90, 99))::INT AS threshold
        FROM store_item_tfidf
    )
    LEFT JOIN threshold_peers USING (period_start, store_type, line_id, store_id, threshold)
    GROUP BY ALL
)
SELECT period_start, store_type, line_id, threshold, count(*) AS n_stores, sum(n_peers)::BIGINT AS n_pairs,
       count(*) FILTER (n_peers >= 1) AS n_with_peer, count(*) FILTER (n_peers >= 5) AS n_eligible,
       max(n_peers) AS n_most_peers
FROM per_store
GROUP BY ALL
