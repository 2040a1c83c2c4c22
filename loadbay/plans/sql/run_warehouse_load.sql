-- The totals per customer once the shop's customers and orders are loaded.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
delta AS (
    SELECT s.* FROM source s LEFT JOIN loaded l USING (order_id)
    WHERE (l.order_id IS NULL OR s.updated_at > l.updated_at)
),
updated AS (
    SELECT customer_id, order_date, amount, updated_at FROM loaded ANTI JOIN delta USING (order_id)
    UNION ALL
    SELECT customer_id, order_date, amount, updated_at FROM delta
),
members AS (
    SELECT customer_id, name, city FROM shop_customers
    UNION ALL
    SELECT customer_id, name, city FROM dw_customers ANTI JOIN shop_customers USING (customer_id)
    WHERE source_system = 'shop'
)
SELECT m.customer_id, name, city, count(*) AS order_count,
       sum(amount)::DECIMAL(28, 2) AS amount_sum, max(updated_at) AS last_change
FROM updated u LEFT JOIN members m ON m.customer_id = u.customer_id
GROUP BY m.customer_id, name, city
