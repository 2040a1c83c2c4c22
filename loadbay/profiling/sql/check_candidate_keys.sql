-- Nulls, repeats and conflicts under four candidate keys.
WITH keyed AS (
    SELECT 'change_id' AS candidate, change_id::VARCHAR AS key, change_id FROM partner_orders
    UNION ALL
    SELECT 'order_no', order_no::VARCHAR, change_id FROM partner_orders
    UNION ALL
    SELECT 'order_no,changed_at', order_no || '|' || changed_at, change_id FROM partner_orders
    UNION ALL
    SELECT 'buyer_id,article,changed_at', buyer_id || '|' || changed_at || '|' || article, change_id
    FROM partner_orders
),
grouped AS (
    SELECT candidate, key, count(*) AS n, count(DISTINCT change_id) AS changes
    FROM keyed GROUP BY ALL
),
names AS (
    SELECT unnest(['change_id', 'order_no', 'order_no,changed_at', 'buyer_id,article,changed_at'])
        AS candidate
)
SELECT candidate, coalesce(max(n) FILTER (key IS NULL), 0) AS null_rows,
       count(key) AS distinct_keys, count(key) FILTER (n > 1) AS repeated_keys,
       count(key) FILTER (changes > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows,
       null_rows = 0 AND conflicting_keys = 0 AS usable
FROM names LEFT JOIN grouped USING (candidate)
GROUP BY candidate
