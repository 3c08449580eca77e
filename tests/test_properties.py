"""Laws of the operations on generated small tables (including NULL, '' and
white-space cells, repeated keys and mixed case)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.operators import browse, clean, text

CELLS = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "b", "a ", "　b", "U盘", "u盘 64G", "x,y", "1", "1.0"]))
ROWS = st.lists(st.tuples(CELLS, CELLS), min_size=0, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "row_id bigint, k string, v string"


def _table(spark, rows):
    return spark.createDataFrame([(i + 1, k, v) for i, (k, v) in enumerate(rows)], SCHEMA)


@SETTINGS
@given(rows=ROWS)
def test_dedup_is_idempotent(spark, rows):
    df = _table(spark, rows)
    once = clean.deduplicate(df, ["k"])
    twice = clean.deduplicate(once, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keys = {k for k, _ in rows}
    assert once.count() == len(keys)


@SETTINGS
@given(rows=ROWS)
def test_preview_matches_applied_fill(spark, rows):
    df = _table(spark, rows)
    change = clean.fill_empty(df, "v", "x")
    p = clean.preview(change).collect()
    applied = clean.apply_change(df, change, "v")
    filled = applied.join(df.select("row_id", F.col("v").alias("old")), "row_id").filter(
        F.col("v").eqNullSafe(F.col("old")) == F.lit(False)
    ).count()
    empties = sum(1 for _, v in rows if v in (None, ""))
    assert filled == empties
    if p:
        assert p[0].affected_count == empties


@SETTINGS
@given(rows=ROWS)
def test_contains_ignores_case_of_text(spark, rows):
    df = _table(spark, rows)
    lower = {r.row_id for r in browse.filter_contains(df, "v", "u盘").collect()}
    upper = {r.row_id for r in browse.filter_contains(df, "v", "U盘").collect()}
    assert lower == upper


@SETTINGS
@given(lines=st.lists(st.sampled_from(["", " ", "a", "a ", "A", "\tb", "b", "　c"]), max_size=10))
def test_dedupe_lines_is_stable(spark, lines):
    df = spark.createDataFrame([("\n".join(lines),)], "t string")
    first = df.select(text.dedupe_lines(F.col("t")).alias("d")).first().d
    again = spark.createDataFrame([("\n".join(first.lines),)], "t string").select(text.dedupe_lines(F.col("t")).alias("d")).first().d
    assert again.lines == first.lines
