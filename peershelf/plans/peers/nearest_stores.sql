-- uses: store_pairs
SELECT period_start, store_type, line_id, store_id, row_number() OVER best::INT AS rank, peer_id, cosine
FROM (SELECT *, least(round(full_cosine, 12), 1) AS cosine FROM store_pairs)
WINDOW best AS (PARTITION BY period_start, store_type, line_id, store_id ORDER BY cosine DESC, peer_id)
QUALIFY rank <= 5
