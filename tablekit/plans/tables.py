"""Jobs over several loaded tables: descriptions, merges and read-only SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import merge, sql
from ..session import read_table

LOADED_TABLES = ("order_sheet", "erp_export", "contact_sheet")


def _loaded(spark: SparkSession, tables_dir: str, names=LOADED_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def describe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, row counts and five-row samples of the loaded tables."""
    return sql.describe_tables(_loaded(spark, tables_dir))


def merge_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger and the ERP export stacked on their shared columns."""
    tables = _loaded(spark, tables_dir, ("order_sheet", "erp_export"))
    return merge.merge_tables(list(tables.items()), mode="common")


IMPORT_TIME = "2026-01-31 00:00:00"


def merge_union(spark: SparkSession, tables_dir: str, imported_at: str = IMPORT_TIME) -> DataFrame:
    """The ledger and the ERP export stacked on all their columns, with the
    source name and one import time per merge."""
    tables = _loaded(spark, tables_dir, ("order_sheet", "erp_export"))
    return merge.merge_tables(list(tables.items()), mode="union", add_source=True, imported_at=imported_at)


_STRIPPED = "regexp_replace({c}, '(?U)^\\\\s+|\\\\s+\\\\z', '')"
_STRICT_PATTERN = "^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strict_number_sql(column: str, sql_type: str = "DOUBLE") -> str:
    """Spark SQL for the strict number of a text column: the stripped text
    when it is wholly an ASCII decimal (sign, fraction, exponent), else NULL."""
    stripped = _STRIPPED.format(c=column)
    return f"CASE WHEN {stripped} RLIKE '{_STRICT_PATTERN}' THEN try_cast({stripped} AS {sql_type}) END"


# Totals are summed as exact decimals, so they do not depend on the partitioning.
TOP10_CUSTOMERS_SQL = f"""
WITH totals AS (
  SELECT customer,
         CASE WHEN count({strict_number_sql('amount', 'DECIMAL(38,10)')}) = count({strict_number_sql('amount')})
              THEN coalesce(CAST(try_sum({strict_number_sql('amount', 'DECIMAL(38,10)')}) AS DOUBLE), SUM({strict_number_sql('amount')}))
              ELSE SUM({strict_number_sql('amount')}) END AS total
  FROM order_sheet
  GROUP BY customer
)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, customer ASC NULLS FIRST) AS INT) AS rank,
       customer, total
FROM (SELECT * FROM totals ORDER BY total DESC NULLS LAST, customer ASC NULLS FIRST LIMIT 10)
"""

UNION_LEDGERS_SQL = """
WITH lines AS (
  SELECT 'a' AS side, row_id, order_no, currency FROM order_sheet
  UNION ALL
  SELECT 'b' AS side, row_id, order_no, currency FROM erp_export
)
SELECT l.side, l.row_id, l.order_no, l.currency, r.rate_to_cny AS rate
FROM lines l LEFT JOIN fx_rates r ON l.currency = r.currency
"""

AMOUNT_FILTER_SQL = f"""
SELECT row_id, amount, value
FROM (SELECT row_id, amount, {strict_number_sql('amount')} AS value FROM order_sheet)
WHERE value > 10000
"""

# A caller-written query of the kind the workbench's SQL box receives:
# ledger lines per region with their ERP match rate.
REGION_MATCH_SQL = """
SELECT a.region, COUNT(*) AS lines, COUNT(b.order_no) AS matched_lines
FROM order_sheet a
LEFT JOIN (SELECT DISTINCT order_no, line_no FROM erp_export) b
  ON a.order_no = b.order_no AND a.line_no = b.line_no
GROUP BY a.region
"""


def run_select(spark: SparkSession, tables_dir: str, query: str = REGION_MATCH_SQL) -> DataFrame:
    """One read-only query over the loaded tables (writes are rejected)."""
    return sql.run_select(spark, query, _loaded(spark, tables_dir))


def sql_top10_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest numeric amount total, by SQL."""
    return sql.run_select(spark, TOP10_CUSTOMERS_SQL, _loaded(spark, tables_dir, ("order_sheet",)))


def sql_union_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports' order lines stacked and joined to their CNY rate, by SQL."""
    return sql.run_select(spark, UNION_LEDGERS_SQL, _loaded(spark, tables_dir, ("order_sheet", "erp_export", "fx_rates")))


def sql_amount_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines whose amount, read as a number, exceeds 10,000, by SQL."""
    return sql.run_select(spark, AMOUNT_FILTER_SQL, _loaded(spark, tables_dir, ("order_sheet",)))


# Reference SQL (DuckDB) for the merge.
MERGE_COMMON_SQL = """
WITH s AS (
  SELECT 0 AS src, row_id AS rid, order_no, line_no, customer, amount, currency, order_date, status FROM order_sheet
  UNION ALL
  SELECT 1 AS src, row_id AS rid, order_no, line_no, customer, amount, currency, order_date, status FROM erp_export
)
SELECT row_number() OVER (ORDER BY src, rid) AS row_id,
       COALESCE(order_no, '') AS order_no, COALESCE(line_no, '') AS line_no, COALESCE(customer, '') AS customer,
       COALESCE(amount, '') AS amount, COALESCE(currency, '') AS currency, COALESCE(order_date, '') AS order_date,
       COALESCE(status, '') AS status
FROM s
"""

# Reference SQL (DuckDB) for the two numeric-text queries: white space is the
# Unicode White_Space set, numbers are whole-text ASCII decimals.
_DUCK_STRIPPED = r"regexp_replace(amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')"
_DUCK_STRICT = (f"CASE WHEN regexp_full_match({_DUCK_STRIPPED}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({_DUCK_STRIPPED} AS DOUBLE) END")

TOP10_CUSTOMERS_REFERENCE_SQL = f"""
WITH totals AS (
  SELECT customer, CAST(SUM(CAST({_DUCK_STRICT} AS DECIMAL(38,10))) AS DOUBLE) AS total
  FROM order_sheet GROUP BY customer
)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, customer ASC NULLS FIRST) AS INTEGER) AS rank, customer, total
FROM totals ORDER BY total DESC NULLS LAST, customer ASC NULLS FIRST LIMIT 10
"""

AMOUNT_FILTER_REFERENCE_SQL = f"""
SELECT row_id, amount, value FROM (SELECT row_id, amount, {_DUCK_STRICT} AS value FROM order_sheet) WHERE value > 10000
"""
