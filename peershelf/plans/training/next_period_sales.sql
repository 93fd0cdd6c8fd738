-- uses: top_share_labels
SELECT if(day(period_start) = 16, period_start - 15, (period_start - INTERVAL 1 MONTH)::DATE + 15) AS period_start,
       store_type, line_id, store_id, item_id, label, daily_qty AS target_qty
FROM top_share_labels
