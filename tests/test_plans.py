"""Physical plans: built-in expressions only, pushed filters, no single-task windows,
and results that do not depend on the partitioning."""

import os

import pytest

from tablekit.plans import ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_list_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(ledger.filter_in(spark, small_dir))
    assert "PushedFilters: [In(status" in plan or "PushedFilters: [IsNotNull(status), In(status" in plan


def test_top_duplicates_limits_before_shuffle(spark, small_dir):
    df = ledger.top_duplicates(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_positions_are_exact_with_many_small_partitions(spark, data_dir):
    from pyspark.sql import functions as F

    from tablekit.functions.sequence import with_position

    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(k) for k in keys]
    try:
        spark.conf.set(keys[0], "40")
        spark.conf.set(keys[1], "16384")
        df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "order_sheet.parquet"))
        rows = with_position(df, [F.col("amount").asc_nulls_first(), F.col("row_id").asc()], "pos").select("pos", "row_id", "amount").collect()
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)
    want = sorted(rows, key=lambda r: (r.amount is not None, (r.amount or "").encode("utf-8"), r.row_id))
    assert [r.pos for r in want] == list(range(1, len(rows) + 1))
