"""Total order value by order priority and order status, zero-filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.pivot import crosstab
from ..session import read_table

# Reference SQL (DuckDB) for the same result.
PRIORITY_STATUS_PIVOT_SQL = """
WITH keyed AS (SELECT * FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderpriority <> ''),
     p AS (SELECT DISTINCT o_orderpriority FROM keyed),
     s AS (SELECT DISTINCT o_orderstatus FROM orders WHERE o_orderstatus IS NOT NULL AND o_orderstatus <> ''),
     t AS (SELECT o_orderpriority, o_orderstatus, SUM(CAST(o_totalprice AS DECIMAL(30,6))) AS v
           FROM keyed GROUP BY 1, 2)
SELECT p.o_orderpriority, s.o_orderstatus, CAST(COALESCE(t.v, 0) AS DOUBLE) AS total_price
FROM p CROSS JOIN s LEFT JOIN t USING (o_orderpriority, o_orderstatus)
"""


def priority_status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "orders").select("o_orderpriority", "o_orderstatus", "o_totalprice")
    return crosstab(orders, "o_orderpriority", "o_orderstatus", "o_totalprice", "sum", "total_price")
