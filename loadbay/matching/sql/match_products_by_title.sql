-- All pairs of titles that share three quarters of their words.
WITH titles AS (
    SELECT listing_id, NULL AS product_key, title FROM partner_products
    UNION ALL
    SELECT NULL, product_key, title FROM dw_products
),
sets AS (
    SELECT *, list_distinct([lower(w) FOR w IN regexp_extract_all(title, '[A-Za-z0-9]+')]) AS words
    FROM titles
),
uses AS (SELECT listing_id, product_key, len(words) AS size, unnest(words) AS word FROM sets)
SELECT l.listing_id, p.product_key, count(*) / (l.size + p.size - count(*)) AS similarity
FROM uses l JOIN uses p USING (word)
WHERE l.listing_id IS NOT NULL AND p.product_key IS NOT NULL
GROUP BY l.listing_id, p.product_key, l.size, p.size
HAVING similarity >= 0.75
