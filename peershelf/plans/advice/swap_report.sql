-- uses: swap_recommendations, swap_recommendations_profit
SELECT rule, store_type, p.line_id,
       row_number() OVER (
           PARTITION BY rule, store_type, p.line_id
           ORDER BY store_id, o.class_name NULLS FIRST, p.subclass NULLS FIRST, rank
       ) AS position,
       store_id, store_name, o.line_name, o.class_name, p.subclass, rank,
       out_item_id, o.item_name AS out_item_name, in_item_id, i.item_name AS in_item_name,
       out_real_qty, out_pred_qty, in_pred_qty, out_pred_profit, in_pred_profit
FROM (
    SELECT 'quantity' AS rule, * FROM swap_recommendations
    UNION ALL BY NAME
    SELECT 'profit' AS rule, * FROM swap_recommendations_profit
) p
LEFT JOIN store_latest USING (store_id)
LEFT JOIN item_master o ON o.item_id = out_item_id
LEFT JOIN item_master i ON i.item_id = in_item_id
