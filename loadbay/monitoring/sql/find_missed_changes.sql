-- The differences that a look-back of 30 days never repairs.
WITH source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
limits AS (SELECT max(updated_at) - INTERVAL 30 DAY AS horizon FROM loaded),
compared AS (
    SELECT order_id, CASE
               WHEN l.updated_at IS NULL AND s.updated_at < horizon THEN 'never_loaded'
               WHEN s.updated_at > l.updated_at AND s.updated_at < horizon THEN 'missed_update'
               WHEN s.updated_at = l.updated_at
                AND (s.customer_id, s.order_date, s.status, s.quantity, s.amount) IS DISTINCT FROM
                    (l.customer_id, l.order_date, l.status, l.quantity, l.amount)
                   THEN 'silent_change'
               WHEN s.updated_at < l.updated_at THEN 'source_older'
               WHEN s.updated_at IS NULL THEN 'purged' END AS reason,
           s.updated_at AS source_updated_at, l.updated_at AS stored_updated_at
    FROM source s FULL JOIN loaded l USING (order_id), limits
)
SELECT * FROM compared WHERE reason IS NOT NULL
