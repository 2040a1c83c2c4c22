-- Every version of every buyer, as a single full load gives it.
WITH moments AS (
    SELECT buyer_id, changed_at,
           nullif(trim(full_name, ' '), '') AS full_name, nullif(trim(email, ' '), '') AS email,
           nullif(trim(phone, ' '), '') AS phone, nullif(trim(town, ' '), '') AS town
    FROM partner_buyers WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id, changed_at ORDER BY change_id DESC) = 1
),
openings AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY buyer_id ORDER BY changed_at)
    QUALIFY row_number() OVER w = 1
         OR full_name IS DISTINCT FROM lag(full_name) OVER w
         OR email IS DISTINCT FROM lag(email) OVER w
         OR phone IS DISTINCT FROM lag(phone) OVER w
         OR town IS DISTINCT FROM lag(town) OVER w
)
SELECT buyer_id, (row_number() OVER w)::INTEGER AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, full_name, email, phone, town
FROM openings
WINDOW w AS (PARTITION BY buyer_id ORDER BY changed_at)
