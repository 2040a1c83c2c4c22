-- The hundred changes of each export month with the least hash.
WITH changes AS (
    SELECT DISTINCT change_id, date_trunc('month', exported_at)::DATE AS export_month, order_no,
           total
    FROM partner_orders
)
SELECT *, count(*) OVER (PARTITION BY export_month) AS stratum_size
FROM changes
QUALIFY row_number() OVER (PARTITION BY export_month ORDER BY sha256(change_id::VARCHAR)) <= 100
