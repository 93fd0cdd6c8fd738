-- uses: idf_fences
SELECT period_start, store_type, line_id, store_id, item_id, daily_qty, max_daily_qty,
       0.1 + 0.9 * daily_qty / nullif(max_daily_qty, 0) AS tf, idf, tf * idf AS tfidf
FROM (
    SELECT *, max(daily_qty) OVER (PARTITION BY period_start, store_type, line_id, store_id) AS max_daily_qty
    FROM item_daily
)
JOIN item_idf USING (period_start, store_type, line_id, item_id)
JOIN idf_fences USING (period_start, store_type, line_id)
JOIN item_master USING (item_id, line_id)
WHERE idf <= upper_fence + 1e-9 AND tfidf > 0 AND item_name IS NOT NULL AND coalesce(class_name, '') NOT LIKE '%온라인%'
