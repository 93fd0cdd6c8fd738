-- uses: item_daily_by_promo
WITH RECURSIVE sold AS (
    SELECT store_id, item_id, line_id, max(qty) AS qty
    FROM item_daily_by_promo
    WHERE period_start = DATE '2021-04-01' AND qty > 0
    GROUP BY ALL
), items AS (
    SELECT DISTINCT item_id, line_id FROM sold
), shares AS (
    SELECT store_id, item_id, coalesce(qty, 0) / sum(qty) OVER (PARTITION BY store_id) AS share
    FROM (SELECT DISTINCT store_id FROM sold)
    CROSS JOIN items
    LEFT JOIN sold USING (store_id, item_id)
), nearest AS MATERIALIZED (
    SELECT own.item_id, other.item_id AS nearest_id, corr(own.share, other.share) AS correlation
    FROM shares own
    JOIN shares other ON own.store_id = other.store_id AND own.item_id <> other.item_id
    GROUP BY own.item_id, other.item_id
    HAVING min(own.share) < max(own.share) AND min(other.share) < max(other.share) AND round(correlation, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY own.item_id ORDER BY round(correlation, 9) DESC, other.item_id) = 1
), reached AS (
    SELECT item_id, item_id AS origin FROM items
    UNION
    SELECT if(reached.item_id = nearest_id, nearest.item_id, nearest_id), origin
    FROM reached
    JOIN nearest ON reached.item_id IN (nearest.item_id, nearest_id)
)
SELECT item_id, line_id, nearest_id, correlation, group_id, count(*) OVER (PARTITION BY group_id) AS n_items
FROM items
JOIN (SELECT item_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (item_id)
LEFT JOIN nearest USING (item_id)
