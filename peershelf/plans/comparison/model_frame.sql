-- uses: labelled_set, promo_features
WITH judged AS (
    SELECT trim(store_id, ' ') AS store_id, trim(item_id, ' ') AS item_id, period_start,
           max(label2) AS label2, max(label3) AS label3, max(label4) AS label4
    FROM extra_labels
    GROUP BY 1, 2, 3
), stacked AS (
    SELECT split, store_type, line_id, store_id, item_id, store_name, class_name, item_name,
           l.pred_tfidf, l.pred_qty, l.real_tfidf, l.real_qty, label, label2, label3, label4,
           b2g1, b1g1, disc, b2g1_next, b1g1_next, disc_next
    FROM labelled_set l
    JOIN (VALUES (DATE '2021-04-01', 'train'), (DATE '2021-04-16', 'test')) s(period_start, split) USING (period_start)
    JOIN item_predictions USING (period_start, store_type, line_id, store_id, item_id)
    LEFT JOIN promo_features USING (split, item_id)
    LEFT JOIN judged USING (period_start, store_id, item_id)
)
SELECT *
FROM (FROM stacked WHERE split = 'test' UNION ALL FROM stacked WHERE split = 'train' AND COLUMNS(*) IS NOT NULL)
QUALIFY count(DISTINCT (split, label)) OVER (PARTITION BY store_type, line_id, store_id) = 4
