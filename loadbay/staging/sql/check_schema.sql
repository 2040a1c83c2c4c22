-- The order log's columns against the agreed ones, under Spark's type names.
WITH expected (column_name, expected_type) AS (
    VALUES ('change_id', 'bigint'), ('order_no', 'bigint'), ('buyer_id', 'string'),
           ('article', 'string'), ('placed_on', 'date'), ('state', 'string'), ('qty', 'int'),
           ('total', 'decimal(18,2)'), ('currency', 'string'), ('changed_at', 'timestamp_ntz'),
           ('exported_at', 'timestamp_ntz')
),
actual AS (
    SELECT lower(column_name) AS column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE partner_orders)
)
SELECT column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN expected_type = actual_type THEN 'ok' ELSE 'type_differs' END AS status
FROM expected FULL JOIN actual USING (column_name)
