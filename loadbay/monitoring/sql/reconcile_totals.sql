-- Source and warehouse side by side for each order date.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop')
SELECT order_date, count(s.updated_at) AS source_orders, count(l.updated_at) AS warehouse_orders,
       coalesce(sum(s.amount), 0)::DECIMAL(28, 2) AS source_amount,
       coalesce(sum(l.amount), 0)::DECIMAL(28, 2) AS warehouse_amount,
       count(*) FILTER (l.updated_at IS NULL) AS source_only,
       count(*) FILTER (s.updated_at IS NULL) AS warehouse_only,
       source_amount = warehouse_amount AND source_only + warehouse_only = 0 AS balanced
FROM source s FULL JOIN loaded l USING (order_id, order_date)
GROUP BY 1
