-- uses: store_cosine
SELECT *
FROM (SELECT *, unnest(range(90, 99))::INT AS threshold FROM store_cosine)
WHERE cosine >= threshold / 100
