-- uses: store_spells
SELECT * FROM store_spells WHERE version_rank > 1
