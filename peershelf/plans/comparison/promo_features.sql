-- uses: item_master, promo_calendar
WITH flags AS (
    SELECT item_id, yyyymm, if(b2g1 > 0, 1, b2g1) AS b2g1, if(b1g1 > 0, 1, b1g1) AS b1g1, if(disc > 0, 1, disc) AS disc
    FROM promo_calendar
)
SELECT split, i.item_id,
       coalesce(a.b2g1, 0) AS b2g1, coalesce(a.b1g1, 0) AS b1g1, coalesce(a.disc, 0) AS disc,
       coalesce(b.b2g1, 0) AS b2g1_next, coalesce(b.b1g1, 0) AS b1g1_next, coalesce(b.disc, 0) AS disc_next
FROM (SELECT item_id, unnest(['train', 'test']) AS split, unnest(['202104', '202105']) AS next_month FROM item_master) i
LEFT JOIN flags a ON a.item_id = i.item_id AND a.yyyymm = '202104'
LEFT JOIN flags b ON b.item_id = i.item_id AND b.yyyymm = next_month
