"""Worked examples and edge cases of the table operations, on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablekit.functions.numerals import amount_words
from tablekit.functions.values import convert_date, has_date_shape, loose_number, strip_ws
from tablekit.operators import browse, clean, merge, pivot, profile, sql, text, validate
from tablekit.operators.validate import Rule


@pytest.fixture()
def wells(spark):
    return spark.createDataFrame(
        [(4, "Nordhang", "118.5", None), (7, "Alte Mühle", "", "trocken"), (9, "Süd 2", "n/a", "")],
        "row_id bigint, well string, depth string, note string",
    )


def test_first_page_and_user_columns(wells):
    assert browse.user_columns(wells) == ["well", "depth", "note"]
    page, total = browse.browse(wells, page=2, page_size=2)
    assert total == 3 and [r.row_id for r in page.collect()] == [9]


def test_like_wildcards_and_text_sort(spark):
    df = spark.createDataFrame([(1, "ABC"), (2, "ac"), (3, None)], "row_id bigint, v string")
    assert [r.row_id for r in browse.filter_contains(df, "v", "a_c").collect()] == [1]
    nums = spark.createDataFrame([(1, "9"), (2, "10"), (3, "")], "row_id bigint, v string")
    ordered = browse.sort_rows(nums, "v").orderBy("position")
    assert [r.v for r in ordered.collect()] == ["", "10", "9"]


def test_fill_split_convert(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "row_id bigint, v string")
    after = [r.after for r in clean.fill_empty(df, "v", "x").orderBy("row_id").collect()]
    assert after == ["x", "x", " "]
    parts = spark.createDataFrame([(1, "a, b,c"), (2, "d")], "row_id bigint, v string")
    wide = clean.split_column(parts, "v", ",", max_splits=1).orderBy("row_id").collect()
    assert [(r.v_1, r.v_2) for r in wide] == [("a", "b,c"), ("d", "")]
    nums = spark.createDataFrame([(1, "30"), (2, "1e7"), (3, "1,234"), (4, "")], "row_id bigint, v string")
    got = [(r.after, r.status) for r in clean.convert_number(nums, "v").orderBy("row_id").collect()]
    assert got == [("30.0", "converted"), ("10000000.0", "converted"), ("1,234", "failed"), ("", "empty")]
    dates = spark.createDataFrame([(1, "03/04/2024"), (2, "12/25/2024"), (3, "2024-02-30")], "row_id bigint, v string")
    got = [(r.after, r.status) for r in clean.convert_date(dates, "v").orderBy("row_id").collect()]
    assert got == [("2024-04-03", "converted"), ("2024-12-25", "converted"), ("2024-02-30", "failed")]


def test_regex_replace_python_meaning(spark):
    df = spark.createDataFrame([(1, "a ，b;; c"), (2, None), (3, "x")], "row_id bigint, v string")
    out = clean.regex_replace(df, "v", r"\s*[,，;]+\s*", ", ").orderBy("row_id").collect()
    assert [(r.after, r.status) for r in out] == [("a, b, c", "changed"), (None, None), ("x", None)]
    grouped = spark.createDataFrame([(1, "2024-03-15")], "row_id bigint, v string")
    swapped = clean.regex_replace(grouped, "v", r"(?P<y>\d+)-(\d+)-(\d+)", r"\3/\2/\g<y>").first()
    assert swapped.after == "15/03/2024"
    with pytest.raises(Exception):
        clean.regex_replace(df, "v", "(", "")


def test_loose_numbers_in_stats_and_groups(spark):
    df = spark.createDataFrame([(1, "k", "10"), (2, "k", ""), (3, "k", "12abc"), (4, "k", "x")], "row_id bigint, g string, v string")
    stats = {r.column_name: r for r in profile.table_stats(df).collect()}["v"]
    assert (stats.sum, stats.avg, stats.min, stats.max) == (22.0, 7.33, 0.0, 12.0)
    g = pivot.group_summary(df, "g", "v", "sum").first()
    assert g.sum_v == 22.0
    avg = pivot.group_summary(df, "g", "v", "avg").first()
    assert avg.avg_v == 5.5
    cnt = pivot.group_summary(df, "g", "v", "count").first()
    assert cnt.count_v == 4


def test_quality_report_example(spark):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(["1", "1", "-2", "x", ""])], "row_id bigint, v string")
    r = profile.quality_check(df).first()
    assert r.type == "number"
    assert (r.empty_count, r.duplicate_count) == (1, 1)
    assert r.issues == ["empty", "duplicate", "negative"] and r.level == "error"


def test_range_regex_and_id_rules(spark):
    df = spark.createDataFrame([(1, "", "12ab"), (2, "5", "ab12"), (3, "11", "")], "row_id bigint, n string, t string")
    rules = [Rule("n", "range", {"min": 5, "max": 10}), Rule("t", "regex", {"pattern": r"\d+"})]
    got = sorted((r.row_id, r.rule_no, r.reason) for r in validate.violations(df, rules).collect())
    assert got == [(1, 1, "not_a_number"), (2, 2, "no_match"), (3, 1, "too_high")]
    ids = spark.createDataFrame([(1, "110101199003077334"), (2, "110101199003077336"), (3, "13812345678"), (4, "12812345678")],
                                "row_id bigint, v string")
    audit = {r.row_id: r for r in validate.id_phone_audit(ids, ["v"]).collect()}
    assert (audit[1].valid, audit[1].reason) == (False, "check_digit")
    assert (audit[2].valid, audit[2].sex, audit[2].birth_date) == (True, "男", dt.date(1990, 3, 7))
    assert audit[3].valid and (audit[4].valid, audit[4].reason) == (False, "prefix")


def test_merge_modes(spark):
    x = spark.createDataFrame([(1, "a1", "b1")], "row_id bigint, a string, b string")
    y = spark.createDataFrame([(1, "b2", None)], "row_id bigint, b string, c string")
    union = merge.merge_tables([("x", x), ("y", y)], mode="union")
    assert union.columns == ["row_id", "a", "b", "c"]
    rows = [tuple(r) for r in union.orderBy("row_id").collect()]
    assert rows == [(1, "a1", "b1", ""), (2, "", "b2", "")]
    common = merge.merge_tables([("x", x), ("y", y)], mode="common")
    assert common.columns == ["row_id", "b"] and common.count() == 2


def test_text_jobs(spark):
    df = spark.createDataFrame([(1, "fooBarURL"), (2, "unit_price")], "id bigint, t string")
    styles = text.case_styles(F.col("t"))
    rows = df.select("id", *[c.alias(n) for n, c in styles.items()]).orderBy("id").collect()
    assert rows[0].snake == "foo_bar_u_r_l" and rows[0].camel == "fooBarURL"
    assert rows[1].camel == "unitPrice" and rows[1].capital == "Unit Price"
    pasted = spark.createDataFrame([(1, " a\r\nb\n\na \nB\n")], "id bigint, t string")
    d = pasted.select(text.dedupe_lines(F.col("t")).alias("d")).first().d
    assert (d.before_count, d.after_count, d.lines) == (6, 3, ["a", "b", "B"])


def test_money_words(spark):
    vals = ["12345.67", "0.059", "100", "10001", "100000000", "abc", "12345678901234567"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.w for r in df.select(amount_words(F.col("v")).alias("w")).collect()]
    assert got == ["壹万贰仟叁佰肆拾伍元陆角柒分", "零元伍分", "壹佰元整", "壹万零壹元整", "壹亿元整", "", ""]


def test_value_readers(spark):
    df = spark.createDataFrame([(" 7 ",), ("2024-03-15",), ("¥5",), (None,), ("1,234.50",)], "v string")
    got = [r.n for r in df.select(loose_number("v").alias("n")).collect()]
    assert got == [7.0, 2024.0, 0.0, None, 1.0]
    shapes = spark.createDataFrame([("20240115",), ("2024-13-45",), ("2024年1月5日",), ("1/2/24",)], "v string")
    assert [r.s for r in shapes.select(has_date_shape(strip_ws("v")).alias("s")).collect()] == [True, True, True, False]
    d = spark.createDataFrame([("　2024/3/5\t",)], "v string").select(convert_date("v").alias("d")).first().d
    assert d == dt.date(2024, 3, 5)


def test_read_only_sql(spark, wells):
    out = sql.run_select(spark, "WITH t AS (SELECT * FROM p) SELECT count(*) AS n FROM t", {"p": wells})
    assert out.first().n == 3
    for bad in ["DROP TABLE p", "INSERT INTO p VALUES (1, 'a', 'b', 'c')", "SELECT 1; SELECT 2", "CREATE TABLE z AS SELECT 1"]:
        with pytest.raises(sql.NotAQuery):
            sql.run_select(spark, bad, {"p": wells})


def test_dedup_preview_and_row_ids(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)], "row_id bigint, k string")
    change = clean.deduplicate_change(df, ["k"])
    p = clean.preview(change).collect()
    assert [r.row_id for r in p] == [2, 5] and p[0].affected_count == 2 and p[0].total_rows == 5
    fresh = clean.with_row_id(df.drop("row_id").withColumn("pos", F.monotonically_increasing_id()), [F.col("pos")], "rid")
    assert sorted(r.rid for r in fresh.collect()) == [1, 2, 3, 4, 5]


def test_line_sorting(spark):
    df = spark.createDataFrame([(1, "bb\n a\n\n中国\ncc\n阿\nd")], "id bigint, text string")

    def lines(by, desc=False):
        return [r.line for r in text.sort_lines(df, "id", by, desc).orderBy("position").collect()]

    assert lines("length", True) == ["cc", "中国", "bb", "d", "阿", "a"]
    assert lines("original", True) == ["bb", "a", "中国", "cc", "阿", "d"]
    pinyin = lines("pinyin")
    assert pinyin.index("阿") < pinyin.index("中国")


def test_double_quoted_names_and_regex_replacements(spark):
    df = spark.createDataFrame([(1, "a-1"), (2, "b-22")], "row_id bigint, `订单 编号` string")
    out = sql.run_select(spark, 'SELECT "订单 编号" AS v FROM t ORDER BY row_id', {"t": df}, double_quoted_identifiers=True)
    assert [r.v for r in out.collect()] == ["a-1", "b-22"]
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") == "false"
    new, n = text.find_replace(F.col("t"), r"([a-z])-(\d+)", "$2:$1[$&]", use_regex=True, case_sensitive=True)
    got = spark.createDataFrame([("x a-1 b-22",)], "t string").select(new.alias("t"), n.alias("n")).first()
    assert (got.t, got.n) == ("x 1:a[a-1] 22:b[b-22]", 2)


def test_crosstab_grid(spark):
    df = spark.createDataFrame([(1, "东", "甲", "5"), (2, "东", "乙", "x"), (3, "西", "甲", "2"), (4, "", "甲", "9"), (5, "南", "", "1")],
                               "row_id bigint, r string, c string, v string")
    grid = {row["r"]: (row["乙"], row["甲"]) for row in pivot.crosstab_wide(df, "r", "c", None, "count").collect()}
    assert grid == {"东": (1, 1), "西": (0, 1), "南": (0, 0)}
    sums = {row["r"]: (row["乙"], row["甲"]) for row in pivot.crosstab_wide(df, "r", "c", "v", "sum").collect()}
    assert sums == {"东": (0.0, 5.0), "西": (0.0, 2.0), "南": (0.0, 0.0)}
