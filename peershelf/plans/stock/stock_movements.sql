SELECT 'V' || replace(store_code, ' ', '') AS store_id, trim(item_id, ' ') AS item_id,
       stock_date, buy_qty, stock_qty, sold_qty
FROM stock_days
WHERE trim(store_code, ' ') <> '' AND trim(item_id, ' ') <> ''
  AND stock_date BETWEEN DATE '2021-05-16' AND DATE '2021-05-31'
  AND greatest(buy_qty, stock_qty, sold_qty) > 0
