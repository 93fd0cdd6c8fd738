-- uses: store_pairs
SELECT period_start, store_type, line_id, mode, least(floor(round(100 * cosine, 10)), 100)::INT AS percent,
       count(*) AS n_pairs
FROM (SELECT *, unnest(['common', 'full']) AS mode, unnest([common_cosine, full_cosine]) AS cosine FROM store_pairs)
WHERE store_id < peer_id
GROUP BY ALL
