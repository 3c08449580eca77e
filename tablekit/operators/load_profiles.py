"""Column profiles of a table that grows by daily loads.

Rows are profiled once, when they are new: per load and column a few counts
and a HyperLogLog sketch of the distinct values. Counts add up and sketches
merge, so the profile of everything loaded so far comes from these small rows
alone, late rows of earlier days included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import STRICT_NUMBER_RE, has_date_shape, strip_ws
from .browse import ROW_ID

#: Sketches have 2**SKETCH_BITS registers, for a standard error of about 0.8 %.
SKETCH_BITS = 14
COUNTS = ("row_count", "blank_count", "number_count", "date_count")
#: Percent of a column's filled cells that make it a number or date column.
TYPE_PERCENT = 70


def partial_profiles(rows: DataFrame, loaded_at: str) -> DataFrame:
    """Counts and a sketch per load (the date of ``loaded_at``) and text column of the given rows.

    All columns are profiled in one aggregation, without multiplying the rows.
    """
    columns = [name for name, kind in rows.dtypes if kind == "string"]
    values = rows.select(F.to_date(loaded_at).alias("load_date"), *(strip_ws(F.col(f"`{c}`")).alias(f"v{i}") for i, c in enumerate(columns)))

    def profile(i: int) -> Column:
        value = F.nullif(F.col(f"v{i}"), F.lit(""))
        number, date = F.count_if(value.rlike(STRICT_NUMBER_RE)), F.count_if(value.isNotNull() & has_date_shape(value))
        return F.struct(
            F.lit(columns[i]).alias("column_name"), F.count("*").alias("row_count"), F.count_if(value.isNull()).alias("blank_count"),
            number.alias("number_count"), date.alias("date_count"), F.hll_sketch_agg(value, F.lit(SKETCH_BITS)).alias("sketch"),
        )

    found = values.groupBy("load_date").agg(F.array(*map(profile, range(len(columns)))).alias("columns"))
    return found.select("load_date", F.inline("columns"))


def running_profiles(partials: DataFrame) -> DataFrame:
    """Per load and column the load's own rows and blanks, and all totals up to and including it.

    ``partials`` may hold several rows per load and column, as late rows were
    profiled on their own. A column has one row per load, so each column's loads are few.
    """
    loads = partials.groupBy("load_date", "column_name").agg(*(F.sum(c).alias(c) for c in COUNTS), F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("column_name").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = loads.select(
        "load_date", "column_name", "row_count", "blank_count", *(F.sum(c).over(so_far).alias(f"total_{c}") for c in COUNTS),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_estimate"),
    )
    filled = F.col("total_row_count") - F.col("total_blank_count")

    def share(count: str) -> Column:
        return (filled > 0) & (F.col(count) * 100 >= filled * TYPE_PERCENT)

    kind = F.when(share("total_number_count"), "number").when(share("total_date_count"), "date").otherwise("text")
    return totals.select(
        "load_date", "column_name", "row_count", "blank_count", F.col("total_row_count").alias("total_rows"),
        F.col("total_blank_count").alias("total_blank"), kind.alias("type"), "distinct_estimate",
    )


class ProfileStore:
    """Partial profiles kept between runs, in one folder per run named after the last row id it covers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _parts(self) -> dict[int, str]:
        """Complete folders by the row id up to which they go."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
        return {int(p.getName().split("_")[1]): p.toString() for p in found if fs.exists(p.suffix("/_SUCCESS"))}

    def add(self, rows: DataFrame, loaded_at: str) -> None:
        """Profile the rows whose row id is above all those profiled so far.

        The filter reaches the scan, so files and row groups of older rows are
        not read. A run that stops midway leaves nothing that counts.
        """
        seen = max(self._parts(), default=None)
        new = rows if seen is None else rows.where(F.col(ROW_ID) > seen)
        last = new.agg(F.max(ROW_ID)).first()[0]
        if last is not None:
            partial_profiles(new.where(F.col(ROW_ID) <= last), loaded_at).write.parquet(f"{self.root}/upto_{last}_{uuid.uuid4().hex}")

    def partials(self) -> DataFrame | None:
        """Everything profiled so far, or None before the first rows."""
        parts = self._parts()
        return self.spark.read.parquet(*parts.values()) if parts else None
