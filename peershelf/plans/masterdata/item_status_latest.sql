WITH tidy AS (
    SELECT trim(item_id, ' ') AS item_id, class_date, nullif(trim(organize_kind, ' '), '') AS organize_kind
    FROM item_status
)
SELECT *, coalesce(class_date BETWEEN DATE '2021-04-16' AND DATE '2021-04-30', false) AS is_new
FROM tidy
WHERE item_id <> ''
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY class_date DESC NULLS LAST, organize_kind) = 1
