-- Each partition of the fact table before and after the delta.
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
entries AS (
    SELECT source_system, order_date, amount, true AS is_before,
           source_system <> 'shop' OR order_id NOT IN (SELECT order_id FROM delta) AS is_after
    FROM dw_orders
    UNION ALL
    SELECT 'shop', order_date, amount, false, true FROM delta
)
SELECT source_system, date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (is_before) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       (sum(amount) FILTER (is_after))::DECIMAL(28, 2) AS amount_after,
       bool_or(is_before <> is_after) AS rewritten
FROM entries GROUP BY ALL
