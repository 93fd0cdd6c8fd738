-- uses: model_frame
WITH long AS (
    SELECT split, store_type, line_id, store_id, item_id, unnest(range(7)) AS feature,
           unnest([pred_qty, b2g1, b1g1, disc, b2g1_next, b1g1_next, disc_next]) AS x
    FROM model_frame
), scale AS (
    SELECT store_type, line_id, store_id, feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM long
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT * EXCLUDE (z), z[1] AS z_pred_qty, z[2] AS z_b2g1, z[3] AS z_b1g1, z[4] AS z_disc,
       z[5] AS z_b2g1_next, z[6] AS z_b1g1_next, z[7] AS z_disc_next
FROM (
    SELECT split, store_type, line_id, store_id, item_id, list(round((x - mean) / deviation, 9) ORDER BY feature) AS z
    FROM long
    JOIN scale USING (store_type, line_id, store_id, feature)
    GROUP BY ALL
)
