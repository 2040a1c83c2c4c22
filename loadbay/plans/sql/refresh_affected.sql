-- The totals of the customer-months that the delta enters or leaves.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
delta AS (
    SELECT s.* FROM source s LEFT JOIN loaded l USING (order_id)
    WHERE (l.order_id IS NULL OR s.updated_at > l.updated_at)
      AND (s.updated_at < (SELECT max(updated_at) FROM loaded)) IS NOT TRUE
),
updated AS (
    SELECT customer_id, order_date, amount, updated_at FROM loaded ANTI JOIN delta USING (order_id)
    UNION ALL
    SELECT customer_id, order_date, amount, updated_at FROM delta
),
touched AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month FROM delta
    UNION
    SELECT customer_id, date_trunc('month', order_date)::DATE
    FROM loaded SEMI JOIN delta USING (order_id)
)
SELECT t.customer_id, order_month, count(order_date) AS order_count,
       sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM touched t
LEFT JOIN updated u ON u.customer_id IS NOT DISTINCT FROM t.customer_id
                   AND date_trunc('month', order_date)::DATE = order_month
GROUP BY t.customer_id, order_month
