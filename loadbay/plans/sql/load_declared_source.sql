-- Each order line's greatest valid version, with the runs that saw the line and that version first.
WITH valid AS (
    SELECT *, CASE WHEN l_shipdate < '1998-01-01' THEN 1
                   WHEN l_shipdate < '2000-01-01' THEN 2 ELSE 3 END AS run
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE l_linenumber IS NOT NULL AND l_shipdate IS NOT NULL
      AND isfinite(l_quantity) AND l_quantity > 0
)
SELECT 'wholesale' AS source_system, l_orderkey AS order_id, l_linenumber AS line_no,
       o_custkey AS customer_id, l_partkey AS part_id, l_quantity AS quantity,
       l_extendedprice AS amount, l_shipdate AS shipped_at,
       min(run) OVER (PARTITION BY l_orderkey, l_linenumber) AS first_run, run AS last_run
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC, l_partkey DESC NULLS LAST, l_quantity DESC,
             l_extendedprice DESC NULLS LAST
) = 1
