-- Each buyer's best match among the customers who share a contact.
WITH buyers AS (
    SELECT * FROM partner_buyers
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
records AS (
    SELECT buyer_id, NULL AS customer_key, email, phone FROM buyers
    UNION ALL
    SELECT NULL, customer_key, email, phone FROM dw_customers
),
contacts AS (
    SELECT buyer_id, customer_key, 'email' AS kind, lower(trim(email, ' ')) AS contact
    FROM records WHERE contains(email, '@')
    UNION ALL
    SELECT buyer_id, customer_key, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM records WHERE length(digits) >= 7
),
known AS (
    SELECT * FROM contacts WHERE customer_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10
),
candidates AS (
    SELECT c.buyer_id, k.customer_key, if(count(*) = 2, 'both', min(kind)) AS shared
    FROM contacts c JOIN known k USING (kind, contact)
    WHERE c.buyer_id IS NOT NULL
    GROUP BY c.buyer_id, k.customer_key
)
SELECT buyer_id, count(shared) AS candidate_count,
       first(customer_key ORDER BY shared, customer_key) AS customer_key, min(shared) AS matched_on
FROM buyers LEFT JOIN candidates USING (buyer_id)
GROUP BY buyer_id
