-- The shop's facts, those of merged accounts with their survivor's key.
WITH RECURSIVE survivors AS (
    SELECT customer_id, customer_id AS survivor_id FROM shop_customers WHERE merged_into IS NULL
    UNION ALL
    SELECT c.customer_id, s.survivor_id
    FROM survivors s JOIN shop_customers c ON c.merged_into = s.customer_id
),
moves AS (
    SELECT s.customer_id, d.customer_key AS survivor_key
    FROM survivors s JOIN dw_customers d ON d.source_system = 'shop' AND d.customer_id = survivor_id
    WHERE s.customer_id <> survivor_id
)
SELECT order_id, customer_id, coalesce(survivor_key, o.customer_key) AS customer_key,
       (survivor_key <> o.customer_key) IS TRUE AS repointed
FROM dw_orders o LEFT JOIN moves USING (customer_id)
WHERE source_system = 'shop'
