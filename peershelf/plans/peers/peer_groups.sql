-- uses: store_cosine
WITH RECURSIVE reached AS (
    SELECT DISTINCT period_start, store_type, line_id, store_id, store_id AS origin FROM store_item_tfidf
    UNION
    SELECT period_start, store_type, line_id, peer_id, origin
    FROM reached
    JOIN store_cosine USING (period_start, store_type, line_id, store_id)
    WHERE cosine >= 0.98 AND overlap >= 5 AND origin < peer_id
)
SELECT *, count(*) OVER (PARTITION BY period_start, store_type, line_id, group_id) AS n_members
FROM (SELECT period_start, store_type, line_id, store_id, min(origin) AS group_id FROM reached GROUP BY ALL)
