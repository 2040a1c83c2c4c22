-- Every check on every row of the star schema, counted per table and source.
WITH members AS (
    SELECT 'dw_customers' AS table_name, source_system, customer_id::VARCHAR AS id,
           customer_key AS key
    FROM dw_customers
    UNION ALL
    SELECT 'dw_products', source_system, sku, product_key FROM dw_products
),
facts AS (
    SELECT *,
           (SELECT list(c.customer_id) FROM dw_customers c
            WHERE c.source_system = o.source_system AND c.customer_key = o.customer_key) AS owners,
           EXISTS (FROM dw_products p
                   WHERE p.source_system = o.source_system AND p.product_key = o.product_key)
               AS has_product,
           customer_key IS DISTINCT FROM '-1' AS names_customer,
           product_key IS DISTINCT FROM '-1' AS names_product
    FROM dw_orders o
),
judged AS (
    SELECT table_name, source_system,
           count(*) OVER (PARTITION BY table_name, source_system, id) > 1 AS duplicate_row,
           key IS DISTINCT FROM CASE WHEN (source_system, id) = ('unknown', '-1') THEN '-1' ELSE
               sha256(length(source_system) || ':' || source_system || length(id) || ':' || id)
           END AS foreign_member_key
    FROM members
    UNION ALL BY NAME
    SELECT name AS table_name, 'unknown' AS source_system,
           NOT EXISTS (FROM members WHERE table_name = name AND source_system = 'unknown'
                                      AND id = '-1' AND key = '-1') AS missing_unknown_member
    FROM (VALUES ('dw_customers'), ('dw_products')) dimensions(name)
    UNION ALL BY NAME
    SELECT 'dw_orders' AS table_name, source_system,
           count(*) OVER (PARTITION BY source_system, order_id) > 1 AS duplicate_row,
           names_customer AND owners IS NULL AS dangling_customer,
           names_customer AND owners IS NOT NULL
               AND list_contains(owners, customer_id) IS NOT TRUE AS wrong_customer,
           NOT names_customer AND customer_id IS NOT NULL AS unknown_customer,
           names_product AND NOT has_product AS dangling_product,
           NOT names_product AS unknown_product
    FROM facts
)
SELECT table_name, source_system, check_name, count(*) AS checked_rows,
       count(*) FILTER (fails) AS failed_rows
FROM (
    UNPIVOT judged ON COLUMNS(* EXCLUDE (table_name, source_system))
    INTO NAME check_name VALUE fails
)
GROUP BY ALL
