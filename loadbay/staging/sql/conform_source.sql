-- Every row of the order log in the warehouse's layout.
SELECT 'partner' AS source_system, change_id, order_no AS order_id, buyer_id AS customer_id,
       nullif(trim(article, ' '), '') AS sku,
       CASE WHEN regexp_full_match(trim(placed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND trim(placed_on, ' ') >= '0001'
            THEN try_cast(trim(placed_on, ' ') AS DATE) END AS order_date,
       lower(nullif(trim(state, ' '), '')) AS status, qty AS quantity,
       CASE WHEN regexp_full_match(trim(total, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
            THEN try_cast(trim(total, ' ') AS DECIMAL(18, 2)) END AS amount,
       changed_at AS updated_at
FROM partner_orders
