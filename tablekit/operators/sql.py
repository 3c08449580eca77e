"""Read-only SQL over loaded tables, and table descriptions for its authors.

The text must parse as a single query (SELECT, WITH, VALUES, TABLE or
FROM); Spark's own query parser decides, so inserts, DDL and second
statements are rejected before anything runs. Double-quoted identifiers are
accepted as names, so column names with spaces or Chinese can be quoted as
in other SQL dialects. This guards against accidental writes; it is not a
sandbox.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .browse import ROW_ID, user_columns


class NotAQuery(ValueError):
    pass


DOUBLE_QUOTED = "spark.sql.ansi.doubleQuotedIdentifiers"


def check_read_only(spark: SparkSession, sql: str) -> None:
    """Raise :class:`NotAQuery` unless ``sql`` is exactly one query."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(sql)
    except Exception as exc:
        raise NotAQuery(f"only a single read-only query is allowed: {str(exc).splitlines()[0]}") from None


def run_select(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
               double_quoted_identifiers: bool = False) -> DataFrame:
    """Register ``tables`` as temporary views and run one read-only query.

    With ``double_quoted_identifiers`` the text may quote names with ``"``
    (as SQLite and standard SQL do) instead of backticks; the setting holds
    only while the query is parsed and analysed.
    """
    before = spark.conf.get(DOUBLE_QUOTED, "false")
    if double_quoted_identifiers:
        spark.conf.set(DOUBLE_QUOTED, "true")
    try:
        check_read_only(spark, sql)
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        spark.conf.set(DOUBLE_QUOTED, before)


def describe_tables(tables: Mapping[str, DataFrame], sample_rows: int = 5) -> DataFrame:
    """One row per table: column names, row count and the first rows as text.

    The sample holds the ``sample_rows`` rows of smallest ``row_id``, each as
    its cells in column order (NULL kept).
    """
    parts = []
    for name, df in tables.items():
        cols = user_columns(df)
        cells = F.array(*[F.col(f"`{c}`").cast("string") for c in cols])
        first = df.select(ROW_ID, cells.alias("cells")).orderBy(ROW_ID).limit(sample_rows)
        rows = df.count()
        parts.append(first.agg(F.sort_array(F.collect_list(F.struct(ROW_ID, "cells"))).alias("s")).select(
            F.lit(name).alias("table_name"),
            F.array(*[F.lit(c) for c in cols]).alias("columns"),
            F.lit(rows).cast("long").alias("row_count"),
            F.transform("s", lambda x: x["cells"]).alias("sample"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
