-- Each buyer's change with and without the exports of March and April 2024.
WITH buyers AS (
    SELECT * FROM partner_buyers
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
remaining AS (
    SELECT * FROM partner_buyers
    WHERE exported_at < '2024-03-01' OR exported_at >= '2024-05-01'
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT buyer_id, b.change_id AS change_before, r.change_id AS change_after, r.full_name, r.town,
       CASE WHEN r.change_id IS NULL THEN 'removed' WHEN r.change_id = b.change_id THEN 'kept'
            ELSE 'reverted' END AS effect
FROM buyers b LEFT JOIN remaining r USING (buyer_id)
