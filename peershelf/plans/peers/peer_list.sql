-- uses: threshold_choice
SELECT period_start, store_type, line_id, p.store_id, peer_id, own.store_name, peer.store_name AS peer_name,
       threshold, cosine, count(*) OVER (PARTITION BY period_start, store_type, line_id, p.store_id) AS n_peers
FROM threshold_peers p
JOIN threshold_choice USING (period_start, store_type, line_id, threshold)
LEFT JOIN store_latest own ON own.store_id = p.store_id
LEFT JOIN store_latest peer ON peer.store_id = peer_id
QUALIFY n_peers >= 5
