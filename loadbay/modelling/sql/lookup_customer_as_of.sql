-- Each order change with its buyer's latest record at that time.
WITH changes AS (SELECT DISTINCT * FROM partner_orders),
records AS (
    SELECT * FROM partner_buyers
    QUALIFY row_number() OVER (PARTITION BY buyer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT c.change_id, order_no, c.buyer_id, c.changed_at, b.change_id AS buyer_change_id,
       full_name, town
FROM changes c
ASOF LEFT JOIN records b ON b.buyer_id = c.buyer_id AND b.changed_at <= c.changed_at
