-- How each shop order differs between source and warehouse.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
compared AS (
    SELECT order_id, s.order_id IS NOT NULL AS in_source, l.order_id IS NOT NULL AS in_warehouse,
           nullif(concat_ws(',',
               CASE WHEN s.customer_id IS DISTINCT FROM l.customer_id THEN 'customer_id' END,
               CASE WHEN s.order_date IS DISTINCT FROM l.order_date THEN 'order_date' END,
               CASE WHEN s.status IS DISTINCT FROM l.status THEN 'status' END,
               CASE WHEN s.quantity IS DISTINCT FROM l.quantity THEN 'quantity' END,
               CASE WHEN s.amount IS DISTINCT FROM l.amount THEN 'amount' END), '') AS differing
    FROM source s FULL JOIN loaded l USING (order_id)
)
SELECT order_id,
       CASE WHEN NOT in_warehouse THEN 'insert' WHEN NOT in_source THEN 'missing'
            WHEN differing IS NULL THEN 'unchanged' ELSE 'update' END AS change_type,
       CASE WHEN in_source AND in_warehouse THEN differing END AS changed_columns
FROM compared
