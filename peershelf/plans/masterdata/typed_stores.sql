SELECT DISTINCT * FROM (SELECT trim(COLUMNS(*), ' ') FROM store_types)
WHERE store_type <> '' AND store_id <> '' AND line_id <> ''
