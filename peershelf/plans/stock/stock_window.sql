-- uses: stock_movements, scored_rows
SELECT * FROM stock_movements SEMI JOIN scored_rows USING (store_id, item_id)
