"""The wholesale system, a normalised relational source. Only the columns in use are declared."""

from loadbay.tables import Log, Table

LINES = Log(
    "lineitem",
    {
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_shipdate": "timestamp_ntz",
    },
    arrival="l_shipdate",
)
ORDERS = Table(
    "orders",
    {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "timestamp_ntz"},
)
CUSTOMERS = Table("customer", {"c_custkey": "bigint"})
PARTS = Table("part", {"p_partkey": "bigint"})
SUPPLIERS = Table("supplier", {"s_suppkey": "bigint"})

TABLES = (LINES, ORDERS, CUSTOMERS, PARTS, SUPPLIERS)
