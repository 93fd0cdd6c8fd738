-- uses: store_item_tfidf
SELECT period_start, store_type, line_id, store_id, count(tfidf) AS n_carried, list(tfidf ORDER BY item_id) AS weights
FROM (SELECT DISTINCT period_start, store_type, line_id, store_id FROM store_item_tfidf)
JOIN (SELECT DISTINCT period_start, store_type, line_id, item_id FROM store_item_tfidf)
    USING (period_start, store_type, line_id)
LEFT JOIN store_item_tfidf USING (period_start, store_type, line_id, store_id, item_id)
GROUP BY ALL
