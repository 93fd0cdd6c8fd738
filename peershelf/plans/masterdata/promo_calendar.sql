WITH merged AS (
    SELECT trim(item_id, ' ') AS item_id, trim(yyyymm, ' ') AS yyyymm,
           max(b2g1) AS b2g1, max(b1g1) AS b1g1, max(disc) AS disc, max(event_day) AS event_day
    FROM promotions
    GROUP BY 1, 2
)
SELECT *,
       CASE WHEN b2g1 > 0 THEN 'B2G1' WHEN b1g1 > 0 THEN 'B1G1' WHEN disc > 0 THEN 'DISC' ELSE 'NONE' END AS promo,
       CASE WHEN disc > 0 THEN 'DISC' WHEN b1g1 > 0 THEN 'B1G1' WHEN b2g1 > 0 THEN 'B2G1' ELSE 'NONE' END
           AS promo_disc_first
FROM merged
WHERE item_id <> '' AND yyyymm <> ''
