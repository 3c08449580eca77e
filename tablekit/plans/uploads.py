"""Loading the CSV files of the upload folder (``upload_files``), and watching the daily loads of ``erp_export``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.load_profiles import ProfileStore, partial_profiles, running_profiles
from ..session import job_dir, read_table
from ..sources.csv_uploads import load_uploads
from ..sources.merged_uploads import merge_uploads as merge_files
from ..sources.merged_uploads import named_table


def load_into(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Load files not yet finished under ``out_dir``; one table per file.

    Tables are written partitioned by ``file_id``; the ids of committed files
    are then added to a ``loaded`` list, so a rerun after a stop skips them
    and a file is never loaded twice.
    """
    tables = f"{out_dir}/tables"
    done_path = f"{out_dir}/loaded"
    try:
        done = spark.read.parquet(done_path)
        todo = files.join(done, "file_id", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        todo = files
    long = load_uploads(todo)
    (long.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_id").parquet(tables))
    todo.select("file_id").write.mode("append").parquet(done_path)
    return spark.read.schema(long.schema).parquet(tables)


def load_csv_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every uploaded CSV file as its own all-text table (long form)."""
    files = read_table(spark, tables_dir, "upload_files").select("file_id", "content")
    out = load_into(spark, files, out_dir or job_dir(spark, "csv_tables"))
    return out.select(
        F.col("file_id").cast("long"), "row_id", "column_position", "column_name", "value"
    )


def merge_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None, imported_at: str | None = None) -> DataFrame:
    """All uploaded CSV files stacked into one table, written to ``<out_dir>/merged`` with named columns."""
    files = read_table(spark, tables_dir, "upload_files")
    merged, names = merge_files(files, imported_at or f"{dt.datetime.now(dt.UTC):%Y-%m-%d %H:%M:%S}")
    named_table(merged, names).write.parquet(f"{out_dir or job_dir(spark, 'merged_uploads')}/merged")
    return merged


def profile_daily_loads(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Profile of each day's ERP rows beside that of everything loaded up to that day.

    With the same ``store_dir`` a further run reads only rows added since.
    """
    store = ProfileStore(spark, store_dir or job_dir(spark, "load_profiles"))
    rows = read_table(spark, tables_dir, "erp_export")
    store.add(rows, "exported_at")
    partials = store.partials()
    return running_profiles(partial_profiles(rows.limit(0), "exported_at") if partials is None else partials)
