WITH tidy AS (
    SELECT nullif(trim(COLUMNS(['store_id', 'pos_no', 'item_id', 'sale_kind', 'deal_kind', 'cancelled']), ' '), ''),
           oper_date, sale_seq, qty, price * qty - member_disc - vat - promo_disc AS amt, loaded_at
    FROM pos_lines
)
SELECT *,
       make_date(year(oper_date), month(oper_date), if(day(oper_date) <= 15, 1, 16)) AS period_start,
       replace(concat(store_id, strftime(oper_date, '%Y%m%d'), pos_no, sale_seq), ' ', '') AS receipt_id,
       CASE WHEN coalesce(sale_kind, '') NOT IN ('1', '2', '3', '4', '5', '6', '9', 'A') THEN 'sale_kind'
            WHEN coalesce(deal_kind, '') NOT IN ('01', '33', '61') THEN 'deal_kind'
            WHEN cancelled IS DISTINCT FROM 'N' THEN 'cancelled' END AS rejected_for
FROM tidy
