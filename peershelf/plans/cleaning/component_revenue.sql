-- uses: component_rows
SELECT period_start, store_type, line_id, item_id,
       coalesce(sum(qty) FILTER (NOT from_set), 0) AS direct_qty,
       coalesce(sum(qty) FILTER (from_set), 0) AS set_qty,
       round(coalesce(sum(amt / n_components), 0), 6) AS amt
FROM (
    SELECT *, count(*) OVER (PARTITION BY store_type, store_id, receipt_id, sold_item_id) AS n_components
    FROM component_rows
)
GROUP BY ALL
