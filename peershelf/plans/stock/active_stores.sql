-- uses: typed_stores, till_headers
SELECT store_type, line_id, count(DISTINCT store_id) AS n_active
FROM typed_stores
JOIN till_headers USING (store_id)
WHERE period_start = DATE '2021-04-16'
GROUP BY ALL
