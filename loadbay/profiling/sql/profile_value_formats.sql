-- The formats of four text columns.
WITH cells AS (
    SELECT 'placed_on' AS column_name, placed_on AS value FROM partner_orders
    UNION ALL SELECT 'total', total FROM partner_orders
    UNION ALL SELECT 'article', article FROM partner_orders
    UNION ALL SELECT 'phone', phone FROM partner_buyers
)
SELECT column_name,
       regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'),
                      '[a-z]', 'a', 'g') AS value_format,
       count(*) AS row_count, min(value) AS example
FROM cells GROUP BY ALL
