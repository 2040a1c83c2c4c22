-- The shop's facts with the changes applied that a look-back of 30 days never sees.
WITH source AS (
    SELECT * EXCLUDE (sku) FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (
    SELECT order_id, customer_id, order_date, status, quantity, amount, updated_at
    FROM dw_orders WHERE source_system = 'shop'
),
missed AS (
    SELECT s.*
    FROM (SELECT * FROM source EXCEPT SELECT * FROM loaded) s LEFT JOIN loaded l USING (order_id)
    WHERE s.updated_at = l.updated_at
       OR (l.order_id IS NULL OR s.updated_at > l.updated_at)
          AND s.updated_at < (SELECT max(updated_at) FROM loaded) - INTERVAL 30 DAY
)
SELECT *, true AS repaired FROM missed
UNION ALL
SELECT *, false FROM loaded ANTI JOIN missed USING (order_id)
