-- The customer dimension with the partner's buyers and the unknown member.
WITH buyers AS (
    SELECT * FROM partner_buyers
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT source_system, customer_id, customer_key, name, email, phone, city, updated_at
FROM dw_customers WHERE source_system <> 'partner' AND customer_key <> '-1'
UNION ALL
SELECT 'unknown', -1, '-1', NULL, NULL, NULL, NULL, NULL
UNION ALL
SELECT 'partner', buyer_id, sha256('7:partner' || length(buyer_id::VARCHAR) || ':' || buyer_id),
       nullif(trim(full_name, ' '), ''), lower(nullif(trim(email, ' '), '')),
       nullif(trim(phone, ' '), ''), nullif(trim(town, ' '), ''), changed_at
FROM buyers
