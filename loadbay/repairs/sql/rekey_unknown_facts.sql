-- All facts, with the real key where the unknown customer has arrived.
SELECT o.source_system, order_id, o.customer_id,
       if(o.customer_key = '-1', coalesce(c.customer_key, '-1'), o.customer_key) AS customer_key,
       amount, o.updated_at, o.customer_key = '-1' AND c.customer_key IS NOT NULL AS rekeyed
FROM dw_orders o LEFT JOIN dw_customers c USING (source_system, customer_id)
