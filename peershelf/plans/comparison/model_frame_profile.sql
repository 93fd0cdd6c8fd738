-- uses: model_frame
SELECT split, store_type, line_id, store_id, count(*) AS n_rows,
       count(DISTINCT class_name) AS n_classes, count(DISTINCT item_name) AS n_item_names,
       count(*) FILTER (label = 1) AS n_label, count(*) FILTER (label2 = 1) AS n_label2,
       count(*) FILTER (label3 = 1) AS n_label3, count(*) FILTER (label4 = 1) AS n_label4,
       coalesce(sum(pred_qty), 0) AS pred_qty, coalesce(sum(real_qty), 0) AS real_qty
FROM model_frame
GROUP BY ALL
