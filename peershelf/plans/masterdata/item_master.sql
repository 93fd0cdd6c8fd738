WITH tidy AS (
    SELECT nullif(replace(item_id, ' ', ''), '') AS item_id,
           nullif(replace(item_name, ' ', ''), '') AS item_name,
           nullif(trim(COLUMNS(* EXCLUDE (item_id, item_name)), ' '), '')
    FROM item_catalog
)
SELECT * EXCLUDE (business_unit)
FROM tidy
WHERE business_unit = '1' AND item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY item_name, large_id, large_name, line_id, line_name, class_id, class_name, subclass_id, subclass
) = 1
