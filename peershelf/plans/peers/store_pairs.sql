-- uses: store_item_tfidf
WITH cells AS (
    SELECT *, sum(tfidf * tfidf) OVER (PARTITION BY period_start, store_type, line_id, store_id) AS squared_norm
    FROM store_item_tfidf
)
SELECT period_start, store_type, line_id, a.store_id, b.store_id AS peer_id, count(*) AS overlap,
       sum(a.tfidf * b.tfidf) / sqrt(sum(a.tfidf * a.tfidf) * sum(b.tfidf * b.tfidf)) AS common_cosine,
       sum(a.tfidf * b.tfidf) / sqrt(max(a.squared_norm) * max(b.squared_norm)) AS full_cosine
FROM cells a
JOIN cells b USING (period_start, store_type, line_id, item_id)
WHERE a.store_id <> b.store_id
GROUP BY ALL
