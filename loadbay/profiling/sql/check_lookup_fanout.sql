-- The keys that occur in the order log and more than once in their own table.
WITH used AS (
    SELECT 'buyer' AS lookup, buyer_id::VARCHAR AS key_value, count(*) AS order_rows
    FROM partner_orders GROUP BY ALL
    UNION ALL
    SELECT 'article', trim(article, ' '), count(*) FROM partner_orders GROUP BY ALL
),
offered AS (
    SELECT 'buyer' AS lookup, buyer_id::VARCHAR AS key_value, count(*) AS lookup_rows
    FROM partner_buyers GROUP BY ALL
    UNION ALL
    SELECT 'article', trim(article, ' '), count(*) FROM partner_products GROUP BY ALL
)
SELECT lookup, key_value, order_rows, lookup_rows, order_rows * (lookup_rows - 1) AS extra_rows
FROM used JOIN offered USING (lookup, key_value)
WHERE lookup_rows > 1 AND key_value <> ''
