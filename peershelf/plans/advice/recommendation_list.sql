-- uses: swap_recommendations, best_items
SELECT store_type, line_id, store_id, item_id, kind, store_name, line_name, class_id, class_name, item_name,
       pred_qty, real_qty
FROM (
    SELECT store_type, line_id, store_id, in_item_id AS item_id, 'add' AS kind FROM swap_recommendations
    UNION ALL
    SELECT store_type, line_id, store_id, item_id, 'keep' FROM best_items
)
JOIN scored_rows USING (store_type, line_id, store_id, item_id)
