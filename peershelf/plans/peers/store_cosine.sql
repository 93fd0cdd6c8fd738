-- uses: store_pairs
SELECT * EXCLUDE (common_cosine, full_cosine), least(round(common_cosine, 12), 1) AS cosine
FROM store_pairs
WHERE cosine >= 0.9
