-- Each record with the least record that its contacts lead to.
WITH RECURSIVE buyers AS (
    SELECT * FROM partner_buyers
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
records AS (
    SELECT {system: source_system, id: customer_id} AS node, email, phone
    FROM dw_customers WHERE source_system <> 'partner'
    UNION ALL
    SELECT {system: 'partner', id: buyer_id}, email, phone FROM buyers
),
contacts AS (
    SELECT node, lower(trim(email, ' ')) AS contact FROM records WHERE contains(email, '@')
    UNION ALL
    SELECT node, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM records WHERE length(digits) >= 7
),
personal AS (SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 10),
links AS (SELECT a.node, b.node AS other FROM personal a JOIN personal b USING (contact)),
reachable AS (
    SELECT node, node AS other FROM records
    UNION
    SELECT r.node, l.other FROM reachable r JOIN links l ON l.node = r.other
)
SELECT node.system AS source_system, node.id AS customer_id, (min(other)).system AS lead_system,
       (min(other)).id AS lead_id, count(*) AS identity_size
FROM reachable GROUP BY node
