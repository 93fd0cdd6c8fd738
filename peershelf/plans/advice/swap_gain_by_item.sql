-- uses: swap_recommendations
SELECT region_id, line_id, item_id, count(gained) AS n_in, count(lost) AS n_out,
       coalesce(sum(gained), 0) AS qty_gained, coalesce(sum(lost), 0) AS qty_lost
FROM (
    SELECT store_id, line_id, in_item_id AS item_id, in_pred_qty AS gained, NULL AS lost FROM swap_recommendations
    UNION ALL
    SELECT store_id, line_id, out_item_id, NULL, out_real_qty FROM swap_recommendations
)
LEFT JOIN store_latest USING (store_id)
GROUP BY ALL
