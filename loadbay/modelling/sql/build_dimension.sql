-- The brands of both product tables, and the unknown member.
WITH brands AS (
    SELECT nullif(trim(brand, ' '), '') AS spelling, true AS in_warehouse FROM dw_products
    UNION ALL
    SELECT nullif(trim(brand, ' '), ''), false FROM partner_products
),
weighted AS (
    SELECT *, lower(spelling) AS code, count(*) OVER (PARTITION BY spelling) AS uses FROM brands
)
SELECT sha256(length(code) || ':' || code) AS brand_key, code AS brand_code,
       first(spelling ORDER BY uses DESC, spelling) AS brand_name,
       count(*) FILTER (in_warehouse) AS warehouse_rows,
       count(*) FILTER (NOT in_warehouse) AS partner_rows
FROM weighted WHERE code IS NOT NULL GROUP BY code
UNION ALL
SELECT '-1', NULL, NULL, count(*) FILTER (in_warehouse), count(*) FILTER (NOT in_warehouse)
FROM brands WHERE spelling IS NULL
