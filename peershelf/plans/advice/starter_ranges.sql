-- uses: item_predictions, price_latest, item_status_latest, target_market_items
WITH sold AS (
    SELECT store_type, line_id, store_id, item_id,
           qty / sum(qty) OVER (PARTITION BY store_type, line_id, store_id) AS share,
           count(DISTINCT store_id) OVER (PARTITION BY store_type, line_id) AS n_stores
    FROM item_daily
    WHERE period_start = DATE '2021-04-16' AND qty > 0
), usual AS (
    SELECT store_type, line_id, item_id, count(*) / max(n_stores) AS reach, sum(share) / max(n_stores) AS mean_share
    FROM sold
    JOIN item_master USING (item_id, line_id)
    WHERE item_name IS NOT NULL AND coalesce(class_name, '') NOT LIKE '%온라인%'
      AND item_id NOT IN (SELECT item_id FROM item_status_latest WHERE is_new)
      AND item_id NOT IN (SELECT item_id FROM target_market_items)
    GROUP BY ALL
    HAVING reach >= 0.1
), served AS (
    SELECT store_type, line_id, store_id, region_id
    FROM typed_stores
    JOIN store_latest USING (store_id)
    ANTI JOIN (FROM item_predictions WHERE period_start = DATE '2021-04-16') USING (store_type, line_id, store_id)
    WHERE close_date IS NULL OR close_date > DATE '2021-04-30'
), ranges AS (
    SELECT store_type, line_id, store_id, u.item_id, reach, mean_share
    FROM served s
    JOIN usual u USING (store_type, line_id)
    JOIN price_latest p ON p.item_id = u.item_id AND p.region_id IS NOT DISTINCT FROM s.region_id
)
SELECT store_type, line_id, store_id, item_id, row_number() OVER shelf::INT AS rank, reach, mean_share,
       share IS NOT NULL AS already_sold
FROM ranges
LEFT JOIN sold USING (store_type, line_id, store_id, item_id)
WINDOW shelf AS (PARTITION BY store_type, line_id, store_id ORDER BY round(mean_share, 9) DESC, item_id)
