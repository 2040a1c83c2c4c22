-- All members, numbered by the load that first brought them.
WITH members AS (
    SELECT DISTINCT source_system, customer_id, 1 AS load_no
    FROM dw_customers WHERE source_system <> 'partner'
    UNION ALL
    SELECT 'partner', buyer_id, if(min(exported_at) < '2024-04-01', 2, 3)
    FROM partner_buyers WHERE buyer_id IS NOT NULL GROUP BY buyer_id
)
SELECT source_system, customer_id,
       row_number() OVER (ORDER BY load_no, source_system, customer_id) AS member_no, load_no
FROM members
