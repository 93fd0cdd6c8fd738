-- uses: stock_movements
SELECT store_id, item_id, sum(buy_qty) AS buy_qty, sum(stock_qty) AS stock_qty, sum(sold_qty) AS sold_qty,
       sum(sold_qty) / nullif(sum(buy_qty), 0) AS sell_through
FROM stock_movements
GROUP BY ALL
