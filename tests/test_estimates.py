"""Error bounds of the one-pass estimates, against exact counts."""

import os

from pyspark.sql import functions as F

from tablekit.functions.values import strip_ws
from tablekit.operators import profile


def test_frequent_values_bounds(spark, data_dir):
    ledger = spark.read.parquet(os.path.join(data_dir, "sf0.01", "order_sheet.parquet"))
    exact = {r.customer: r.n for r in ledger.filter("customer IS NOT NULL AND customer <> ''")
             .groupBy("customer").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    # many tasks, so summaries are merged across partitions
    est = {r.value: r["count"] for r in profile.approx_value_counts(ledger.repartition(7), "customer", 100, 0.001).collect()}
    assert len(est) <= 100
    for value, count in exact.items():
        if count > n / 100:
            assert value in est
    for value, e in est.items():
        assert exact[value] - 0.001 * n <= e <= exact[value] + 0.001 * n


def test_frequent_values_skewed(spark):
    # one value holds a third of the rows
    rows = [("hot",)] * 3000 + [(f"v{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "customer string").repartition(5)
    est = {r.value: r["count"] for r in profile.approx_value_counts(df, "customer", 100, 0.001).collect()}
    assert abs(est["hot"] - 3000) <= 9


def test_distinct_estimates_within_five_percent(spark, data_dir):
    ledger = spark.read.parquet(os.path.join(data_dir, "sf0.01", "order_sheet.parquet"))
    prof = {r.column_name: r for r in profile.approx_column_profile(ledger).collect()}
    for c in ["order_no", "customer", "amount", "remark"]:
        s = strip_ws(c)
        exact = ledger.select(F.when(s != "", s).alias("v")).agg(F.countDistinct("v").alias("d"), F.count("v").alias("n")).first()
        assert prof[c].non_blank == exact.n
        assert abs(prof[c].distinct_estimate - exact.d) <= 0.05 * exact.d
