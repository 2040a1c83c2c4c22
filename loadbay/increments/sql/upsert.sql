-- The shop's stored orders with all new and strictly newer ones applied.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
delta AS (
    SELECT s.* FROM source s LEFT JOIN loaded l USING (order_id)
    WHERE (l.order_id IS NULL OR s.updated_at > l.updated_at)
)
SELECT order_id, customer_id, order_date, status, quantity, amount, updated_at FROM delta
UNION ALL
SELECT order_id, customer_id, order_date, status, quantity, amount, updated_at
FROM loaded ANTI JOIN delta USING (order_id)
