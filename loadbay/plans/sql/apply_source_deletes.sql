-- What becomes of each stored order and customer, given the shop's extracts.
WITH facts AS (
    SELECT *, source_system = 'shop' AND order_id NOT IN (SELECT order_id FROM shop_orders) AS gone
    FROM dw_orders
),
stored AS (
    SELECT 'order' AS entity, source_system, order_id AS business_id, gone, false AS needed
    FROM facts
    UNION ALL
    SELECT 'customer', source_system, customer_id,
           source_system = 'shop' AND customer_id NOT IN (SELECT customer_id FROM shop_customers),
           customer_key IN (SELECT customer_key FROM facts WHERE NOT gone)
           OR customer_id IN (
               SELECT customer_id FROM facts WHERE NOT gone AND source_system = 'shop'
           )
    FROM dw_customers
),
doubted AS (SELECT entity FROM stored GROUP BY entity HAVING 10 * count_if(gone) > count(*))
SELECT entity, source_system, business_id, outcome,
       CASE WHEN outcome IN ('archived', 'retired') THEN TIMESTAMP '2024-07-01' END AS deleted_at
FROM (
    SELECT *, CASE WHEN NOT gone THEN 'kept' WHEN EXISTS (FROM doubted) THEN 'held'
                   WHEN needed THEN 'retired' ELSE 'archived' END AS outcome
    FROM stored
)
