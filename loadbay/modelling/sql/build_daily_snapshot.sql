-- Every order on every day from its first change on, counted per day and status.
WITH day_ends AS (
    SELECT order_no, changed_at::DATE AS day, lower(nullif(trim(state, ' '), '')) AS status,
           trim(total, ' ')::DECIMAL(18, 2) AS amount
    FROM partner_orders
    WHERE order_no IS NOT NULL
      AND regexp_full_match(trim(placed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(trim(placed_on, ' ') AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(trim(total, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
    QUALIFY row_number() OVER (
        PARTITION BY order_no, changed_at::DATE ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
periods AS (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY order_no ORDER BY day) - 1, max(day) OVER ())
                  AS last_day
    FROM day_ends
),
standing AS (
    SELECT order_no, status, amount,
           unnest(generate_series(day, last_day, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM periods
),
compared AS (
    SELECT *, row_number() OVER days = 1 OR lag(status) OVER days IS DISTINCT FROM status AS entered
    FROM standing WINDOW days AS (PARTITION BY order_no ORDER BY snapshot_date)
)
SELECT snapshot_date, status, count(*) AS order_count, sum(amount)::DECIMAL(28, 2) AS amount_sum,
       count(*) FILTER (entered) AS entered_count
FROM compared GROUP BY ALL
