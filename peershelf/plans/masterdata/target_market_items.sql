-- uses: item_master
SELECT item_id, target_market, item_name, large_id, line_id, class_id, class_name
FROM (SELECT DISTINCT trim(COLUMNS(*), ' ') FROM target_items)
LEFT JOIN item_master USING (item_id)
WHERE item_id <> '' AND target_market <> ''
