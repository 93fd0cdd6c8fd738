-- uses: stock_window, active_stores
SELECT *, n_stores / n_active AS carry_rate
FROM (
    SELECT store_type, line_id, item_id, count(DISTINCT store_id) AS n_stores
    FROM scored_rows
    JOIN stock_window USING (store_id, item_id)
    WHERE buy_qty > 0 OR sold_qty > 0
    GROUP BY ALL
)
LEFT JOIN active_stores USING (store_type, line_id)
