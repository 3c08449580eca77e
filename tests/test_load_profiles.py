"""Profiles kept current load by load, against exact counts over all rows so far."""

import os

import pytest
from pyspark.sql import functions as F

from tablekit.functions.values import has_date_shape, is_strict_number, strip_ws
from tablekit.plans import uploads


def rows_of(df):
    return {(r.load_date, r.column_name): r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_equal_exact_counts(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    got = rows_of(uploads.profile_daily_loads(spark, tables_dir))
    rows = spark.read.parquet(os.path.join(tables_dir, "erp_export.parquet")).withColumn("day", F.to_date("exported_at"))
    days = sorted(r.day for r in rows.select("day").distinct().collect())
    columns = [c for c, t in rows.dtypes if t == "string"]
    assert got.keys() == {(d, c) for d in days for c in columns}
    close = []
    for day in days[:: max(1, len(days) // 2)] + days[-1:]:
        so_far = rows.where(F.col("day") <= day)
        for column in columns:
            v = F.nullif(strip_ws(F.col(column)), F.lit(""))
            e = so_far.agg(
                F.count_if(F.col("day") == day).alias("n"), F.count_if((F.col("day") == day) & v.isNull()).alias("b"), F.count("*").alias("rows"), F.count(v).alias("f"),
                F.count_if(is_strict_number(v)).alias("num"), F.count_if(has_date_shape(v)).alias("date"), F.countDistinct(v).alias("d"),
            ).first()
            r = got[day, column]
            assert (r.row_count, r.blank_count, r.total_rows, r.total_blank) == (e.n, e.b, e.rows, e.rows - e.f)
            assert r.type == ("number" if e.f and e.num / e.f >= 0.7 else "date" if e.f and e.date / e.f >= 0.7 else "text")
            close.append(abs(r.distinct_estimate - e.d) <= 0.05 * e.d)
    assert all(close)


def test_five_loads_read_only_new_rows(spark, small_dir, tmp_out):
    rows = spark.read.parquet(os.path.join(small_dir, "erp_export.parquet"))
    at_once = rows_of(uploads.profile_daily_loads(spark, small_dir))
    edges = [int(q) for q in rows.approxQuantile("row_id", [0.0, 0.2, 0.4, 0.6, 0.8, 1.0], 0.0)]
    edges[0] -= 1
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        # rows profiled before are gone from the table, so they cannot be read again
        rows.where(F.col("row_id").between(low + 1, high)).write.parquet(f"{tmp_out}/{i}/erp_export.parquet")
        last = uploads.profile_daily_loads(spark, f"{tmp_out}/{i}", f"{tmp_out}/store")
    again = uploads.profile_daily_loads(spark, f"{tmp_out}/4", f"{tmp_out}/store")
    assert rows_of(last) == rows_of(again)
    assert rows_of(last).keys() == at_once.keys()
    for key, r in rows_of(last).items():
        want = at_once[key].asDict()
        estimate = want.pop("distinct_estimate")
        assert {k: v for k, v in r.asDict().items() if k != "distinct_estimate"} == want
        assert abs(r.distinct_estimate - estimate) <= max(1, 0.03 * estimate)


def test_empty_table(spark, small_dir, tmp_out):
    spark.read.parquet(os.path.join(small_dir, "erp_export.parquet")).limit(0).write.parquet(f"{tmp_out}/erp_export.parquet")
    assert uploads.profile_daily_loads(spark, tmp_out).count() == 0
