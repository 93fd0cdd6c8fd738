WITH tidy AS (
    SELECT nullif(trim(COLUMNS(['store_id', 'store_name', 'region_id']), ' '), ''), open_date, close_date
    FROM store_history
)
SELECT store_id,
       row_number() OVER (
           PARTITION BY store_id ORDER BY open_date DESC NULLS LAST, close_date DESC NULLS FIRST, store_name, region_id
       )::INT AS version_rank,
       store_name, region_id, open_date, close_date
FROM tidy
WHERE store_id IS NOT NULL
