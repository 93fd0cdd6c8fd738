-- uses: store_spells
SELECT * EXCLUDE (version_rank) FROM store_spells WHERE version_rank = 1
