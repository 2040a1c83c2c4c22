-- The customer rows of the shop and the partner in one layout.
WITH both_sources AS (
    SELECT 'shop' AS source_system, customer_id, name, email, phone, city, merged_into,
           NULL::TIMESTAMP AS changed_at
    FROM shop_customers
    UNION ALL
    SELECT 'partner', buyer_id, full_name, email, phone, town, NULL, changed_at FROM partner_buyers
)
SELECT source_system, customer_id, nullif(trim(name, ' '), '') AS name,
       nullif(trim(email, ' '), '') AS email, nullif(trim(phone, ' '), '') AS phone,
       nullif(trim(city, ' '), '') AS city, merged_into, changed_at
FROM both_sources
