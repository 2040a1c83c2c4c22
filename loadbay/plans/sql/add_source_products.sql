-- The product dimension with the partner's articles and the unknown member.
WITH listings AS (
    SELECT trim(article, ' ') AS sku, listing_id, nullif(trim(title, ' '), '') AS title,
           nullif(trim(brand, ' '), '') AS brand, nullif(trim(name, ' '), '') AS category_name
    FROM partner_products LEFT JOIN partner_categories USING (category_id)
    WHERE trim(article, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY trim(article, ' ') ORDER BY listing_id DESC) = 1
)
SELECT source_system, sku, product_key, title, brand, category
FROM dw_products WHERE source_system <> 'partner' AND product_key <> '-1'
UNION ALL
SELECT 'unknown', '-1', '-1', NULL, NULL, NULL
UNION ALL
SELECT 'partner', sku, sha256('7:partner' || length(sku) || ':' || sku), title, brand, category_name
FROM listings
