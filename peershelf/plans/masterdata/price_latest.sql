WITH tidy AS (
    SELECT nullif(trim(COLUMNS(['item_id', 'region_id']), ' '), ''), price, cost, price - cost AS margin, inserted_at
    FROM item_detail
)
SELECT *
FROM tidy
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id, region_id ORDER BY inserted_at DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST
) = 1
