-- With every delivery released, each change is judged by its own values alone.
WITH changes AS (
    SELECT DISTINCT change_id, order_no, qty, changed_at, exported_at::DATE AS delivery_date,
           (order_no IS NOT NULL
            AND regexp_full_match(trim(placed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(trim(placed_on, ' ') AS DATE) >= DATE '0001-01-01'
            AND regexp_full_match(trim(total, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
           ) IS TRUE AS valid
    FROM partner_orders
),
judged AS (
    SELECT *, CASE WHEN NOT valid THEN 'rejected'
                   WHEN qty < (SELECT min(quantity) FROM dw_orders)
                     OR qty > (SELECT 2 * max(quantity)::BIGINT FROM dw_orders) THEN 'held_row'
              END AS stopped
    FROM changes
)
SELECT change_id, order_no, delivery_date,
       coalesce(stopped, if(row_number() OVER latest = 1, 'published', 'superseded')) AS outcome
FROM judged
WINDOW latest AS (PARTITION BY order_no, stopped ORDER BY changed_at DESC, change_id DESC)
