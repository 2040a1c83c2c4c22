-- Every order line with the keys of its four dimensions.
SELECT l_orderkey, l_linenumber,
       coalesce(sha256('8:customer' || length(c_custkey::VARCHAR) || ':' || c_custkey), '-1')
           AS customer_key,
       coalesce(sha256('4:part' || length(p_partkey::VARCHAR) || ':' || p_partkey), '-1')
           AS part_key,
       coalesce(sha256('8:supplier' || length(s_suppkey::VARCHAR) || ':' || s_suppkey), '-1')
           AS supplier_key,
       coalesce(strftime(o_orderdate, '%Y%m%d')::INTEGER, -1) AS date_key,
       l_quantity, l_extendedprice
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
