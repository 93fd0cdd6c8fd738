-- uses: threshold_peers
WITH from_peers AS (
    SELECT period_start, store_type, line_id, threshold, store_id, item_id, idf,
           sum(cosine * tfidf) / sum(cosine) AS pred_tfidf
    FROM threshold_peers
    JOIN (SELECT * RENAME (store_id AS peer_id) FROM store_item_tfidf)
        USING (period_start, store_type, line_id, peer_id)
    GROUP BY ALL
), best_seller AS (
    SELECT DISTINCT period_start, store_type, line_id, store_id, max_daily_qty FROM store_item_tfidf
)
SELECT period_start, store_type, line_id, threshold, store_id, item_id, pred_tfidf,
       round((pred_tfidf / p.idf - 0.1) / 0.9 * b.max_daily_qty, 9) AS pred_qty,
       (own.tfidf IS NOT NULL)::INT AS carried, own.tfidf AS real_tfidf, own.daily_qty AS real_qty
FROM from_peers p
JOIN best_seller b USING (period_start, store_type, line_id, store_id)
LEFT JOIN store_item_tfidf own USING (period_start, store_type, line_id, store_id, item_id)
