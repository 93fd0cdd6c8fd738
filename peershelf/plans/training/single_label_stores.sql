-- uses: labelled_set
SELECT period_start, store_type, line_id, store_id, count(*) AS n_rows, max(label) AS label
FROM labelled_set
GROUP BY ALL
HAVING count(DISTINCT label) = 1
