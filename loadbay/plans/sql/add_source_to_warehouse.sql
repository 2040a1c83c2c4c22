-- The fact table with one more fact per valid partner order.
WITH valid AS (
    SELECT * FROM partner_orders
    WHERE order_no IS NOT NULL
      AND regexp_full_match(trim(placed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(trim(placed_on, ' ') AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(trim(total, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT source_system, order_id, customer_id, customer_key, product_key, order_date, status,
       quantity, amount, updated_at
FROM dw_orders WHERE source_system <> 'partner'
UNION ALL
SELECT 'partner', order_no, buyer_id,
       CASE WHEN buyer_id IN (SELECT buyer_id FROM partner_buyers)
            THEN sha256('7:partner' || length(buyer_id::VARCHAR) || ':' || buyer_id) ELSE '-1' END,
       CASE WHEN sku IN (SELECT trim(article, ' ') FROM partner_products)
            THEN sha256('7:partner' || length(sku) || ':' || sku) ELSE '-1' END,
       trim(placed_on, ' ')::DATE, lower(nullif(trim(state, ' '), '')), qty,
       trim(total, ' ')::DECIMAL(18, 2), changed_at
FROM (SELECT *, nullif(trim(article, ' '), '') AS sku FROM latest)
