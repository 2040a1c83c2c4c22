-- Each order's latest change and its number of changes.
WITH changes AS (SELECT DISTINCT * FROM partner_orders)
SELECT *, count(*) OVER (PARTITION BY order_no) AS versions
FROM changes WHERE order_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY changed_at DESC, change_id DESC) = 1
