-- uses: component_rows, promo_calendar
SELECT period_start, store_type, c.line_id, store_id, receipt_id, sold_item_id, c.item_id, region_id, sold.class_id,
       coalesce(own.item_name, sold.item_name) AS item_name, coalesce(p.promo, 'NONE') AS promo, sale_days, qty, amt
FROM component_rows c
JOIN item_master sold ON sold.item_id = sold_item_id
LEFT JOIN item_master own ON own.item_id = c.item_id
LEFT JOIN promo_calendar p ON p.item_id = sold_item_id AND p.yyyymm = strftime(period_start, '%Y%m')
