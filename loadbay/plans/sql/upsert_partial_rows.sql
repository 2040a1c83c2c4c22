-- Each buyer's fields, each from the latest change that sent it.
WITH sent AS (
    SELECT buyer_id, changed_at, (changed_at, change_id) AS version,
           nullif(trim(full_name, ' '), '') AS full_name, nullif(trim(email, ' '), '') AS email,
           nullif(trim(phone, ' '), '') AS phone, nullif(trim(town, ' '), '') AS town
    FROM partner_buyers WHERE buyer_id IS NOT NULL
)
SELECT buyer_id,
       last(full_name ORDER BY version) FILTER (full_name IS NOT NULL) AS full_name,
       last(email ORDER BY version) FILTER (email IS NOT NULL) AS email,
       last(phone ORDER BY version) FILTER (phone IS NOT NULL) AS phone,
       last(town ORDER BY version) FILTER (town IS NOT NULL) AS town,
       max(changed_at) AS updated_at
FROM sent GROUP BY buyer_id
