-- The latest version of each shop order that is not stored.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop')
SELECT * FROM source ANTI JOIN loaded USING (order_id)
