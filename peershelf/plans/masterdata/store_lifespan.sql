-- uses: store_spells
SELECT store_id,
       last(store_name ORDER BY version_rank) AS store_name,
       last(open_date ORDER BY version_rank) AS open_date,
       first(close_date ORDER BY version_rank) AS close_date
FROM store_spells
GROUP BY store_id
