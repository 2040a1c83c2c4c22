-- The facts that a load of the shop with a look-back of 30 days inserts or updates.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
keyed AS (
    SELECT 'shop' AS source_system, s.order_id, s.customer_id,
           coalesce(c.customer_key, '-1') AS customer_key,
           coalesce(p.product_key, '-1') AS product_key,
           s.order_date, s.status, s.quantity, s.amount, s.updated_at
    FROM source s
    LEFT JOIN dw_customers c ON c.source_system = 'shop' AND c.customer_id = s.customer_id
    LEFT JOIN dw_products p ON p.source_system = 'shop' AND p.sku = s.sku
)
SELECT k.*, if(l.order_id IS NULL, 'insert', 'update') AS change_type,
       CASE WHEN l.order_id IS NOT NULL THEN concat_ws(',',
           if(k.customer_id IS DISTINCT FROM l.customer_id, 'customer_id', NULL),
           if(k.customer_key <> l.customer_key, 'customer_key', NULL),
           if(k.product_key <> l.product_key, 'product_key', NULL),
           if(k.order_date <> l.order_date, 'order_date', NULL),
           if(k.status IS DISTINCT FROM l.status, 'status', NULL),
           if(k.quantity IS DISTINCT FROM l.quantity, 'quantity', NULL),
           if(k.amount IS DISTINCT FROM l.amount, 'amount', NULL),
           'updated_at') END AS changed_columns
FROM keyed k LEFT JOIN loaded l ON l.order_id = k.order_id
WHERE (l.order_id IS NULL OR k.updated_at > l.updated_at)
  AND (k.updated_at < (SELECT max(updated_at) FROM loaded) - INTERVAL 30 DAY) IS NOT TRUE
