-- The profile of eight columns of the order log.
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (change_id, changed_at, exported_at))::VARCHAR
          FROM partner_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_no, buyer_id, article, placed_on, state, qty, total, remark))
),
counted AS (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS uses FROM cells),
names AS (
    SELECT unnest(['order_no', 'buyer_id', 'article', 'placed_on', 'state', 'qty', 'total',
                   'remark']) AS column_name
)
SELECT column_name, count(uses) AS row_count, count(uses) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(uses) FILTER (value IS NOT NULL) AS top_count
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
