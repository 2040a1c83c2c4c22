-- The buyers whose first order was exported before any record of them.
WITH buyers AS (
    SELECT * FROM partner_buyers
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
arrivals AS (
    SELECT buyer_id, min(exported_at) AS completed_at FROM partner_buyers GROUP BY buyer_id
)
SELECT buyer_id,
       sha256('7:partner' || length(buyer_id::VARCHAR) || ':' || buyer_id) AS customer_key,
       min(o.exported_at) AS inferred_at, completed_at,
       count(DISTINCT o.change_id) FILTER (completed_at IS NULL OR o.exported_at < completed_at)
           AS early_changes,
       full_name
FROM partner_orders o LEFT JOIN arrivals USING (buyer_id) LEFT JOIN buyers USING (buyer_id)
WHERE buyer_id IS NOT NULL
GROUP BY buyer_id, completed_at, full_name
HAVING completed_at IS NULL OR inferred_at < completed_at
