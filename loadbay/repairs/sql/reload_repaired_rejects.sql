-- What becomes of each invalid change once dates and amounts are repaired.
WITH valid AS (
    SELECT * FROM partner_orders
    WHERE order_no IS NOT NULL
      AND regexp_full_match(trim(placed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(trim(placed_on, ' ') AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(trim(total, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
),
repaired AS (
    SELECT DISTINCT change_id, order_no, changed_at,
           regexp_replace(trim(placed_on, ' '), '^([0-9]{2})[.]([0-9]{2})[.]([0-9]{4})$',
                          '\3-\2-\1') AS placed_on,
           replace(trim(total, ' '), ',', '.') AS total
    FROM partner_orders
),
loadable AS (
    SELECT change_id, try_cast(placed_on AS DATE) AS order_date,
           try_cast(total AS DECIMAL(18, 2)) AS amount,
           row_number() OVER (PARTITION BY order_no ORDER BY changed_at DESC, change_id DESC) AS age
    FROM repaired
    WHERE order_no IS NOT NULL
      AND regexp_full_match(placed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(placed_on AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(total, '-?[0-9]{1,12}([.][0-9]{1,2})?')
)
SELECT change_id, order_no,
       CASE WHEN age = 1 THEN 'applied' WHEN age > 1 THEN 'superseded' ELSE 'rejected' END
           AS outcome,
       order_date, amount
FROM repaired ANTI JOIN valid USING (change_id) LEFT JOIN loadable USING (change_id)
