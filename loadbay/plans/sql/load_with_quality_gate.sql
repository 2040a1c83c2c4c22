-- The first outcome that applies to each change, from the whole log at once.
WITH changes AS (
    SELECT DISTINCT change_id, order_no, qty, changed_at, exported_at::DATE AS delivery_date,
           (order_no IS NOT NULL
            AND regexp_full_match(trim(placed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(trim(placed_on, ' ') AS DATE) >= DATE '0001-01-01'
            AND regexp_full_match(trim(total, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
           ) IS TRUE AS valid
    FROM partner_orders
),
calendar AS (
    SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE
               AS delivery_date
    FROM changes
),
deliveries AS (
    SELECT delivery_date, count(change_id) AS size, count(*) FILTER (NOT valid) AS invalid,
           CASE WHEN count(*) OVER before = 14 THEN median(count(change_id)) OVER before END AS usual
    FROM calendar LEFT JOIN changes USING (delivery_date)
    GROUP BY delivery_date
    WINDOW before AS (ORDER BY delivery_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT *, CASE WHEN size < usual / 2 OR size > usual * 2 THEN 'held_volume'
                   WHEN invalid * 100 > size * 4 THEN 'held_errors'
                   WHEN NOT valid THEN 'rejected'
                   WHEN qty < (SELECT min(quantity) FROM dw_orders)
                     OR qty > (SELECT 2 * max(quantity)::BIGINT FROM dw_orders) THEN 'held_row'
              END AS stopped
    FROM changes JOIN deliveries USING (delivery_date)
)
SELECT change_id, order_no, delivery_date,
       coalesce(stopped, if(row_number() OVER latest = 1, 'published', 'superseded')) AS outcome
FROM judged
WINDOW latest AS (PARTITION BY order_no, stopped ORDER BY changed_at DESC, change_id DESC)
