SELECT make_date(year(oper_date), month(oper_date), if(day(oper_date) <= 15, 1, 16)) AS period_start,
       trim(store_id, ' ') AS store_id, oper_date, nullif(trim(pos_no, ' '), '') AS pos_no, sale_seq, loaded_at
FROM pos_headers
WHERE trim(store_id, ' ') <> ''
