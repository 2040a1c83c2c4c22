-- The shop's facts after reloading March 2024.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
refetched AS (
    SELECT s.* FROM source s LEFT JOIN loaded l USING (order_id)
    WHERE s.order_date BETWEEN '2024-03-01' AND '2024-03-31'
       OR l.order_date BETWEEN '2024-03-01' AND '2024-03-31'
)
SELECT order_id, customer_id, order_date, status, quantity, amount, updated_at, true AS reloaded
FROM refetched
UNION ALL
SELECT order_id, customer_id, order_date, status, quantity, amount, updated_at, false
FROM loaded ANTI JOIN refetched USING (order_id)
