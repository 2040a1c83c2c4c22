-- One record per e-mail address from the most recent known values.
WITH buyers AS (
    SELECT * FROM partner_buyers
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
records AS (
    SELECT source_system, customer_id, name, email, phone, city, updated_at
    FROM dw_customers WHERE source_system <> 'partner'
    UNION ALL
    SELECT 'partner', buyer_id, full_name, email, phone, town, changed_at FROM buyers
),
ranked AS (
    SELECT lower(trim(email, ' ')) AS email, source_system,
           nullif(trim(name, ' '), '') AS name, nullif(trim(phone, ' '), '') AS phone,
           nullif(trim(city, ' '), '') AS city,
           row_number() OVER (ORDER BY updated_at DESC, source_system, customer_id) AS rank
    FROM records WHERE contains(email, '@')
)
SELECT email, count(*) AS record_count, count(DISTINCT source_system) AS source_count,
       first(name ORDER BY rank) FILTER (name IS NOT NULL) AS name,
       first(phone ORDER BY rank) FILTER (phone IS NOT NULL) AS phone,
       first(city ORDER BY rank) FILTER (city IS NOT NULL) AS city
FROM ranked GROUP BY email HAVING count(*) <= 10
