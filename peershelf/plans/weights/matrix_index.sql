-- uses: store_item_tfidf
SELECT *,
       row_number() OVER (PARTITION BY period_start, store_type, line_id, axis ORDER BY member_id)::INT AS position,
       CASE axis WHEN 'store' THEN 'A_' || position END AS matrix_key
FROM (
    SELECT period_start, store_type, line_id, 'store' AS axis, store_id AS member_id FROM store_item_tfidf
    UNION
    SELECT period_start, store_type, line_id, 'item', item_id FROM store_item_tfidf
)
