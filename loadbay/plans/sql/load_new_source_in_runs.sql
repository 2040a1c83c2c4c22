-- Each order's latest valid change, with the runs that saw the order and that change first.
WITH valid AS (
    SELECT * FROM partner_orders
    WHERE order_no IS NOT NULL
      AND regexp_full_match(trim(placed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(trim(placed_on, ' ') AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(trim(total, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
),
runs AS (
    SELECT *, CASE WHEN exported_at < '2024-03-01' THEN 1
                   WHEN exported_at < '2024-05-01' THEN 2 ELSE 3 END AS run
    FROM valid
)
SELECT order_no AS order_id, change_id, buyer_id AS customer_id,
       trim(placed_on, ' ')::DATE AS order_date, lower(nullif(trim(state, ' '), '')) AS status,
       trim(total, ' ')::DECIMAL(18, 2) AS amount,
       min(run) OVER (PARTITION BY order_no) AS first_run, run AS last_run
FROM runs
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY changed_at DESC, change_id DESC) = 1
