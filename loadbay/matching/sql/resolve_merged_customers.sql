-- Where each shop account's chain of merges ends, walked back from the ends.
WITH RECURSIVE resolved AS (
    SELECT customer_id, if(merged_into IS NULL, 'ok', 'dangling') AS status,
           if(merged_into IS NULL, customer_id, NULL) AS survivor_id,
           if(merged_into IS NULL, 0, NULL) AS hops
    FROM shop_customers
    WHERE merged_into IS NULL OR merged_into NOT IN (SELECT customer_id FROM shop_customers)
    UNION ALL
    SELECT c.customer_id, status, survivor_id, hops + 1
    FROM resolved r JOIN shop_customers c ON c.merged_into = r.customer_id
),
facts AS (
    SELECT customer_id, count(*) AS n FROM dw_orders WHERE source_system = 'shop' GROUP BY ALL
)
SELECT customer_id, coalesce(status, 'loop') AS status, survivor_id, hops,
       if(hops > 0, coalesce(n, 0), 0) AS facts_to_move
FROM shop_customers LEFT JOIN resolved USING (customer_id) LEFT JOIN facts USING (customer_id)
