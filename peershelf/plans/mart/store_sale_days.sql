-- uses: till_headers
SELECT period_start, store_id, count(DISTINCT oper_date) AS sale_days FROM till_headers GROUP BY ALL
