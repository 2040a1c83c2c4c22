-- Each order's latest status, and the first time of each stage, from the whole log at once.
WITH changes AS (
    SELECT *, lower(nullif(trim(state, ' '), '')) AS stage
    FROM partner_orders WHERE order_no IS NOT NULL
)
SELECT order_no AS order_id,
       first(buyer_id ORDER BY changed_at DESC, change_id DESC) AS customer_id,
       first(stage ORDER BY changed_at DESC, change_id DESC) AS status,
       min(changed_at) FILTER (stage = 'new') AS created_at,
       min(changed_at) FILTER (stage = 'paid') AS paid_at,
       min(changed_at) FILTER (stage = 'shipped') AS shipped_at,
       min(changed_at) FILTER (stage = 'delivered') AS delivered_at,
       min(changed_at) FILTER (stage = 'cancelled') AS cancelled_at,
       min(changed_at) FILTER (stage = 'returned') AS returned_at,
       floor((epoch_us(delivered_at) - epoch_us(created_at)) / 1e6)::BIGINT AS seconds_to_deliver
FROM changes GROUP BY order_no
