-- The customer dimension with the shop's new and changed members.
WITH changed AS (
    SELECT 'shop' AS source_system, s.customer_id,
           coalesce(d.customer_key,
                    sha256('4:shop' || length(s.customer_id::VARCHAR) || ':' || s.customer_id)
           ) AS customer_key,
           s.name, s.email, s.phone, s.city, TIMESTAMP '2024-07-01' AS updated_at
    FROM shop_customers s
    LEFT JOIN dw_customers d ON d.source_system = 'shop' AND d.customer_id = s.customer_id
    WHERE d.customer_id IS NULL
       OR s.name IS DISTINCT FROM d.name OR s.email IS DISTINCT FROM d.email
       OR s.phone IS DISTINCT FROM d.phone OR s.city IS DISTINCT FROM d.city
)
SELECT * FROM changed
UNION ALL BY NAME
SELECT * FROM dw_customers ANTI JOIN changed USING (source_system, customer_id)
