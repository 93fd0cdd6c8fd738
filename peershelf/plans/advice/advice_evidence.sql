-- uses: swap_recommendations, peer_list
WITH supporters AS (
    SELECT store_type, line_id, store_id, item_id, peer_id, peer_name, cosine, daily_qty AS peer_daily_qty,
           cosine * tfidf / sum(cosine * tfidf) OVER proposal AS share, count(*) OVER proposal AS n_supporters
    FROM (SELECT store_type, line_id, store_id, in_item_id AS item_id FROM swap_recommendations)
    JOIN peer_list USING (store_type, line_id, store_id)
    JOIN (SELECT * RENAME (store_id AS peer_id) FROM store_item_tfidf)
        USING (period_start, store_type, line_id, peer_id, item_id)
    WHERE period_start = DATE '2021-04-16'
    WINDOW proposal AS (PARTITION BY store_type, line_id, store_id, item_id)
)
SELECT store_type, line_id, store_id, item_id, row_number() OVER strongest::INT AS rank,
       peer_id, peer_name, cosine, peer_daily_qty, share, n_supporters
FROM supporters
WINDOW strongest AS (PARTITION BY store_type, line_id, store_id, item_id ORDER BY round(share, 9) DESC, peer_id)
QUALIFY rank <= 5
