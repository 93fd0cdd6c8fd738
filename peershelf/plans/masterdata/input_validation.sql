-- uses: item_master, store_latest
SELECT 'pos_lines' AS table_name, count(*) AS n_rows, count(*) - count(DISTINCT t) AS n_repeated,
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')) AS n_incomplete,
       count(*) FILTER (trim(item_id, ' ') IN (SELECT item_id FROM item_master) IS NOT TRUE) AS n_unknown_item,
       count(*) FILTER (trim(store_id, ' ') IN (SELECT store_id FROM store_latest) IS NOT TRUE) AS n_unknown_store
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM pos_lines) t
UNION ALL
SELECT 'pos_headers', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       NULL,
       count(*) FILTER (trim(store_id, ' ') IN (SELECT store_id FROM store_latest) IS NOT TRUE)
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM pos_headers) t
UNION ALL
SELECT 'stock_days', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       count(*) FILTER (trim(item_id, ' ') IN (SELECT item_id FROM item_master) IS NOT TRUE),
       count(*) FILTER ('V' || nullif(replace(store_code, ' ', ''), '')
                        IN (SELECT store_id FROM store_latest) IS NOT TRUE)
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM stock_days) t
UNION ALL
SELECT 'store_history', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       NULL,
       NULL
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM store_history) t
UNION ALL
SELECT 'store_types', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       NULL,
       count(*) FILTER (trim(store_id, ' ') IN (SELECT store_id FROM store_latest) IS NOT TRUE)
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM store_types) t
UNION ALL
SELECT 'item_catalog', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       NULL,
       NULL
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM item_catalog) t
UNION ALL
SELECT 'set_components', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       count(*) FILTER (trim(item_id, ' ') IN (SELECT item_id FROM item_master) IS NOT TRUE),
       NULL
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM set_components) t
UNION ALL
SELECT 'promotions', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       count(*) FILTER (trim(item_id, ' ') IN (SELECT item_id FROM item_master) IS NOT TRUE),
       NULL
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM promotions) t
UNION ALL
SELECT 'item_detail', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       count(*) FILTER (trim(item_id, ' ') IN (SELECT item_id FROM item_master) IS NOT TRUE),
       NULL
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM item_detail) t
UNION ALL
SELECT 'item_status', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       count(*) FILTER (trim(item_id, ' ') IN (SELECT item_id FROM item_master) IS NOT TRUE),
       NULL
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM item_status) t
UNION ALL
SELECT 'target_items', count(*), count(*) - count(DISTINCT t),
       count(*) FILTER (list_contains([coalesce(trim(cell, ' '), '') FOR cell IN cells], '')),
       count(*) FILTER (trim(item_id, ' ') IN (SELECT item_id FROM item_master) IS NOT TRUE),
       NULL
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM target_items) t
