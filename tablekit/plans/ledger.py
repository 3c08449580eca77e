"""Jobs over the order ledger (``order_sheet``): browse, profile, clean, pivot.

Each job takes the folder holding the tables and returns a DataFrame; the
parameters are the ones a user of the workbench would pick for that screen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import browse, clean, cleaning_run, pivot, profile, schema_edit
from ..session import job_dir, read_table
from ..sources.store import TableStore

LEDGER = "order_sheet"


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER)


def browse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 2 (100 rows) of ledger rows from '科技' customers with status
    已审核 or 已发货 that mention 含税 anywhere, sorted by amount text
    descending, with the total match count and page count."""
    df = _ledger(spark, tables_dir)
    page, total = browse.browse(
        df,
        filters={"customer": "科技", "status": ["已审核", "已发货"]},
        search_text="含税",
        sort_column="amount",
        descending=True,
        page=2,
        page_size=100,
    )
    return page.select(
        "position", "row_id", "order_no", "customer", "amount", "status", "remark",
        F.lit(total).cast("long").alias("total_matches"),
        F.lit(browse.total_pages(total, 100)).cast("long").alias("total_pages"),
    )


def filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose product contains 'u盘', ignoring case."""
    return browse.filter_contains(_ledger(spark, tables_dir), "product", "u盘").select("row_id", "product")


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose status is exactly 已审核, 已发货 or 新增."""
    return browse.filter_in(_ledger(spark, tables_dir), "status", "已审核|||已发货|||新增").select("row_id", "status")


def search_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with a cell containing '含税', naming the matching columns."""
    return browse.search(_ledger(spark, tables_dir), "含税").select("row_id", "matched_columns")


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with its place in the text order of amount."""
    return browse.sort_rows(_ledger(spark, tables_dir).select("row_id", "amount"), "amount").select("position", "row_id", "amount")


def paginate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 of 5000 ledger rows in row_id order, with page counts."""
    df = _ledger(spark, tables_dir)
    total = df.count()
    return browse.paginate(df, page=3, page_size=5000).select(
        "position", "row_id", "order_no",
        F.lit(total).cast("long").alias("total_rows"),
        F.lit(browse.total_pages(total, 5000)).cast("long").alias("total_pages"),
    )


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loose-number count, sum, average, minimum and maximum per ledger column."""
    return profile.table_stats(_ledger(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent customers of the ledger."""
    return profile.value_counts(_ledger(spark, tables_dir), "customer", 100).select(
        F.col("rank").cast("int"), "value", "count"
    )


def approx_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 100 most frequent customers, error at most 0.005 % of cells.

    That is fine enough for every customer with over 1 % of the cells to be among them.
    """
    return profile.approx_value_counts(_ledger(spark, tables_dir), "customer", 100, 0.00005)


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct and surplus values per ledger column."""
    return profile.approx_column_profile(_ledger(spark, tables_dir))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, date or text guess per ledger column."""
    return profile.infer_column_types(_ledger(spark, tables_dir))


def top_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus repeated values and the three most repeated per ledger column."""
    return profile.top_duplicates(_ledger(spark, tables_dir))


def _dedup_report(df: DataFrame, kept: DataFrame, columns: list[str]) -> DataFrame:
    total = df.count()
    remaining = kept.count()
    return kept.select(
        *columns,
        F.lit(total - remaining).cast("long").alias("removed"),
        F.lit(remaining).cast("long").alias("remaining"),
    )


def deduplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines without repeats of (order_no, line_no), first row kept."""
    df = _ledger(spark, tables_dir)
    kept = clean.deduplicate(df, ["order_no", "line_no"])
    return _dedup_report(df, kept, ["row_id", "order_no", "line_no", "amount"])


def deduplicate_full_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids left after removing rows that repeat another in every column."""
    df = _ledger(spark, tables_dir)
    kept = clean.deduplicate(df)
    return _dedup_report(df, kept, ["row_id"]).drop("remaining")


def add_column(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The ledger with a column 'reviewed' holding 否, written to the table store."""
    store = TableStore(spark, store_root or job_dir(spark, "table_store"))
    return store.write(LEDGER, schema_edit.add_column(_ledger(spark, tables_dir), ' "reviewed" ', "否"))


def preview_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dry run of splitting remarks on ',': every row that would split, with totals.

    The five first of them are also written as samples.
    """
    df = _ledger(spark, tables_dir).select("row_id", F.col("remark").alias("before"))
    parts = clean.split_parts("before")
    would_split = F.coalesce(F.contains("before", F.lit(",")), F.lit(False))
    totals = df.agg(
        F.count_if(would_split).alias("affected_count"),
        F.max(F.when(would_split, F.size(parts))).alias("new_columns"),
        F.count(F.lit(1)).alias("total_rows"),
    ).first()
    rows = df.where(would_split).select(
        "row_id", "before", F.array_join(parts, " | ").alias("after"),
        F.lit(totals.affected_count).cast("long").alias("affected_count"),
        F.lit(totals.new_columns).cast("int").alias("new_columns"),
        F.lit(totals.total_rows).cast("long").alias("total_rows"),
    )
    rows.orderBy("row_id").limit(5).write.parquet(f"{out_dir or job_dir(spark, 'preview_split')}/samples")
    return rows


def preview_cleaning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dry run of five cleaning steps, each on the ledger as it is: rows affected and failed.

    Five samples of each step are written beside the counts.
    """
    df = _ledger(spark, tables_dir)
    changes = {
        "deduplicate": clean.deduplicate_change(df),
        "fill_empty": clean.fill_empty(df, "region", "未知"),
        "regex_replace": clean.regex_replace(df, "remark", r"\s*[,，;]+\s*", ", "),
        "convert_number": clean.convert_number(df, "amount"),
        "convert_string": clean.convert_string(df, "quantity"),
    }
    out_dir = out_dir or job_dir(spark, "preview_cleaning")
    counts = []
    for name, change in changes.items():
        clean.preview_samples(change).write.parquet(f"{out_dir}/samples/operation={name}")
        counts.append(clean.preview_counts(change).select(F.lit(name).alias("operation"), "*"))
    return reduce(DataFrame.union, counts)


def fill_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty regions filled with 未知."""
    change = clean.fill_empty(_ledger(spark, tables_dir), "region", "未知")
    return change.select("row_id", F.col("after").alias("region"), F.col("status").isNotNull().alias("filled"))


def regex_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remark tag separators (',', '，', ';' with spaces) unified to ', '."""
    change = clean.regex_replace(_ledger(spark, tables_dir), "remark", r"\s*[,，;]+\s*", ", ")
    return change.select("row_id", F.col("after").alias("remark"), F.col("status").isNotNull().alias("changed"))


def split_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remark split on ',' into numbered, stripped parts (long form)."""
    return clean.split_column_long(_ledger(spark, tables_dir), "remark", ",")


def convert_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts rewritten as float text, with empty and failed values marked."""
    change = clean.convert_number(_ledger(spark, tables_dir), "amount")
    return change.select("row_id", F.col("after").alias("amount"), "status")


def convert_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates rewritten as yyyy-MM-dd, with empty and failed values marked."""
    change = clean.convert_date(_ledger(spark, tables_dir), "order_date", "yyyy-MM-dd")
    return change.select("row_id", F.col("after").alias("order_date"), "status")


def convert_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity kept as text: non-empty cells and total rows."""
    change = clean.convert_string(_ledger(spark, tables_dir), "quantity")
    return change.agg(
        F.count_if(F.col("status").isNotNull()).cast("long").alias("converted"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
    )


def preview_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of converting order dates to yyyy-MM-dd."""
    change = clean.convert_date(_ledger(spark, tables_dir), "order_date", "yyyy-MM-dd")
    return clean.preview(change, 5)


CLEANING = (
    cleaning_run.fill("region", "未知"),
    cleaning_run.replace("remark", r"\s*[,，;]+\s*", ", "),
    cleaning_run.to_date("order_date"),
    cleaning_run.to_number("amount"),
)


def clean_ledger(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Fill, unify, convert and de-duplicate the ledger in one run that can be undone.

    The table as it was becomes the snapshot of ``order_sheet`` in the table
    store, the cleaned one its next version (``TableStore.restore`` goes back).
    ``<store_root>/cleaning_report`` says how many rows each step changed or removed.
    """
    root = store_root or job_dir(spark, "table_store")
    store = TableStore(spark, root)
    sheet = read_table(spark, tables_dir, "order_sheet")
    store.snapshot_of("order_sheet", sheet)
    cleaned, counts = cleaning_run.clean(sheet, CLEANING)
    written = store.write("order_sheet", cleaned)
    cleaning_run.report(sheet, CLEANING, counts).write.mode("append").parquet(f"{root}/cleaning_report")
    return written


def typed_order_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed amount, quantity, order day and currency code per ledger row."""
    typed = clean.typed_ledger(_ledger(spark, tables_dir))
    return typed.select("row_id", "amount", "amount_value", "quantity_value", "order_day", "currency_code")


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loose-number amount total per customer, largest first."""
    out = pivot.group_summary(_ledger(spark, tables_dir), "customer", "amount", "sum", "sum_amount")
    return out.select("customer", "sum_amount", "row_count", "rank")


def crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts by region and status, zero-filled, long form."""
    df = _ledger(spark, tables_dir).select("region", "status")
    return pivot.crosstab(df, "region", "status", None, "count", "count")


def drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's columns after dropping remark."""
    return schema_edit.column_listing(schema_edit.drop_column(_ledger(spark, tables_dir), "remark"))


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's columns after renaming customer to 客户名称."""
    return schema_edit.column_listing(schema_edit.rename_column(_ledger(spark, tables_dir), "customer", "客户名称"))


# Reference SQL (DuckDB, tables as views under their names) for jobs whose
# result SQL can state exactly.

FILTER_CONTAINS_SQL = """
SELECT row_id, product FROM order_sheet WHERE product ILIKE '%u盘%'
"""

FILTER_IN_SQL = """
SELECT row_id, status FROM order_sheet WHERE status IN ('已审核', '已发货', '新增')
"""

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY amount ASC NULLS FIRST, row_id) AS position, row_id, amount
FROM order_sheet
"""

PAGINATE_ROWS_SQL = """
WITH t AS (SELECT count(*) AS n FROM order_sheet),
     p AS (SELECT row_number() OVER (ORDER BY row_id) AS position, row_id, order_no FROM order_sheet)
SELECT p.position, p.row_id, p.order_no, t.n AS total_rows, CAST(ceil(t.n / 5000.0) AS BIGINT) AS total_pages
FROM p, t WHERE p.position BETWEEN 10001 AND 15000
"""

VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count
FROM (SELECT customer AS value, count(*) AS count FROM order_sheet
      WHERE customer IS NOT NULL AND customer <> '' GROUP BY customer
      ORDER BY count DESC, value LIMIT 100)
"""

DEDUPLICATE_ROWS_SQL = """
WITH kept AS (SELECT min(row_id) AS row_id FROM order_sheet GROUP BY order_no, line_no),
     n AS (SELECT (SELECT count(*) FROM order_sheet) AS total, (SELECT count(*) FROM kept) AS remaining)
SELECT o.row_id, o.order_no, o.line_no, o.amount, n.total - n.remaining AS removed, n.remaining
FROM order_sheet o JOIN kept USING (row_id), n
"""

FILL_EMPTY_SQL = """
SELECT row_id, CASE WHEN region IS NULL OR region = '' THEN '未知' ELSE region END AS region,
       (region IS NULL OR region = '') AS filled
FROM order_sheet
"""

CONVERT_STRING_SQL = """
SELECT count(*) FILTER (WHERE quantity IS NOT NULL AND quantity <> '') AS converted, count(*) AS total_rows
FROM order_sheet
"""

CROSSTAB_SQL = """
WITH r AS (SELECT DISTINCT region FROM order_sheet WHERE region IS NOT NULL AND region <> ''),
     s AS (SELECT DISTINCT status FROM order_sheet WHERE status IS NOT NULL AND status <> ''),
     c AS (SELECT region, status, count(*) AS n FROM order_sheet GROUP BY 1, 2)
SELECT r.region, s.status, COALESCE(c.n, 0) AS count
FROM r CROSS JOIN s LEFT JOIN c ON c.region = r.region AND c.status = s.status
"""

# Unicode white space (the White_Space property) for DuckDB's regular expressions.
_WS_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_LEDGER_COLUMNS = ("order_no", "line_no", "customer", "product", "quantity", "unit_price", "amount", "currency",
                   "order_date", "status", "region", "sales_rep", "remark")


def _loose_decimal_sql(column: str) -> str:
    prefix = (f"regexp_extract({column}, '^[ \\t\\n\\x0B\\f\\r]*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)")
    return (f"CASE WHEN {column} IS NULL THEN NULL WHEN {prefix} = '' THEN CAST(0 AS DECIMAL(38,10)) "
            f"ELSE CAST(TRY_CAST({prefix} AS DOUBLE) AS DECIMAL(38,10)) END")


GROUP_SUMMARY_SQL = f"""
WITH g AS (
  SELECT customer, CAST(SUM({_loose_decimal_sql('amount')}) AS DOUBLE) AS sum_amount, count(*) AS row_count
  FROM order_sheet WHERE customer IS NOT NULL AND customer <> '' GROUP BY customer
)
SELECT customer, sum_amount, row_count,
       CAST(row_number() OVER (ORDER BY sum_amount DESC NULLS LAST, customer) AS INTEGER) AS rank
FROM g
"""

TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM order_sheet) AS row_count, 13 AS column_count,
       count(*) AS non_empty,
       CAST(round(SUM(d), 2) AS DOUBLE) AS sum, CAST(round(AVG(d), 2) AS DOUBLE) AS avg,
       round(MIN(CAST(d AS DOUBLE)), 2) AS min, round(MAX(CAST(d AS DOUBLE)), 2) AS max
FROM (SELECT {_loose_decimal_sql(c)} AS d FROM order_sheet WHERE {c} IS NOT NULL AND {c} <> '')"""
    for c in _LEDGER_COLUMNS
)

_SEARCH = " OR ".join(f"{c} ILIKE '%含税%'" for c in _LEDGER_COLUMNS)

BROWSE_TABLE_SQL = f"""
WITH m AS (SELECT * FROM order_sheet
           WHERE customer ILIKE '%科技%' AND status IN ('已审核', '已发货') AND ({_SEARCH})),
     t AS (SELECT count(*) AS n FROM m),
     p AS (SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, row_id) AS position, * FROM m)
SELECT position, row_id, order_no, customer, amount, status, remark,
       n AS total_matches, CAST(ceil(n / 100.0) AS BIGINT) AS total_pages
FROM p, t WHERE position BETWEEN 101 AND 200
"""

SEARCH_ALL_COLUMNS_SQL = f"""
SELECT row_id,
       list_filter([{", ".join(f"CASE WHEN {c} ILIKE '%含税%' THEN '{c}' END" for c in _LEDGER_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS matched_columns
FROM order_sheet WHERE {_SEARCH}
"""


def _strip_duck(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"


_NUMBER_FULL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_SHAPE = "^[0-9]{4}[-/年][0-9]{1,2}[-/月][0-9]{1,2}日?$|^[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}$|^[0-9]{8}$"

INFER_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CASE WHEN count(*) = 0 THEN 'text'
            WHEN count(*) FILTER (WHERE regexp_full_match(v, '{_NUMBER_FULL}')) >= 0.7 * count(*) THEN 'number'
            WHEN count(*) FILTER (WHERE regexp_matches(v, '{_DATE_SHAPE}')) >= 0.7 * count(*) THEN 'date'
            ELSE 'text' END AS type,
       COALESCE(count(*) FILTER (WHERE regexp_full_match(v, '{_NUMBER_FULL}')) / NULLIF(count(*), 0), 0.0) AS number_ratio,
       COALESCE(count(*) FILTER (WHERE regexp_matches(v, '{_DATE_SHAPE}')) / NULLIF(count(*), 0), 0.0) AS date_ratio,
       count(*) AS non_blank
FROM (SELECT {_strip_duck(c)} AS v FROM order_sheet) WHERE v IS NOT NULL AND v <> ''"""
    for c in _LEDGER_COLUMNS
)


def _duck_date(s: str, pattern: str, order: str, with_time: bool = False) -> str:
    parts = {k: f"regexp_extract({s}, '{pattern}', {order.index(k) + 1})" for k in "ymd"}
    date = (f"TRY_CAST({parts['y']} || '-' || lpad({parts['m']}, 2, '0') || '-' || lpad({parts['d']}, 2, '0') AS DATE)")
    cond = f"regexp_full_match({s}, '{pattern}')"
    if with_time:
        h, mi, se = (f"CAST(regexp_extract({s}, '{pattern}', {i}) AS INTEGER)" for i in (4, 5, 6))
        cond += f" AND {h} < 24 AND {mi} < 60 AND {se} < 60"
    return f"CASE WHEN {cond} THEN {date} END"


_S = _strip_duck("order_date")
_D = "([0-9]{1,2})"
_T = " ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_CONVERT_DATE_DUCK = "COALESCE(" + ", ".join([
    _duck_date(_S, f"([0-9]{{4}})-{_D}-{_D}", "ymd"),
    _duck_date(_S, f"([0-9]{{4}})/{_D}/{_D}", "ymd"),
    _duck_date(_S, f"{_D}/{_D}/([0-9]{{4}})", "dmy"),
    _duck_date(_S, f"{_D}/{_D}/([0-9]{{4}})", "mdy"),
    _duck_date(_S, "([0-9]{4})([0-9]{2})([0-9]{2})", "ymd"),
    _duck_date(_S, f"([0-9]{{4}})-{_D}-{_D}{_T}", "ymd", True),
    _duck_date(_S, f"([0-9]{{4}})/{_D}/{_D}{_T}", "ymd", True),
]) + ")"

CONVERT_DATE_SQL = f"""
SELECT row_id,
       CASE WHEN d IS NOT NULL THEN strftime(d, '%Y-%m-%d') ELSE order_date END AS order_date,
       CASE WHEN order_date IS NULL OR order_date = '' THEN 'empty' WHEN d IS NOT NULL THEN 'converted' ELSE 'failed' END AS status
FROM (SELECT row_id, order_date, {_CONVERT_DATE_DUCK} AS d FROM order_sheet)
"""

REGEX_REPLACE_SQL = f"""
SELECT row_id, new AS remark, COALESCE(new <> remark, false) AS changed
FROM (SELECT row_id, remark, regexp_replace(remark, '{_WS_CLASS}*[,，;]+{_WS_CLASS}*', ', ', 'g') AS new FROM order_sheet)
"""

SPLIT_COLUMN_SQL = f"""
WITH p AS (
  SELECT row_id,
         CASE WHEN remark IS NULL OR remark = '' THEN []
              ELSE list_transform(string_split(remark, ','), lambda x: {_strip_duck('x')}) END AS parts
  FROM order_sheet
),
q AS (SELECT row_id, parts, (SELECT max(len(parts)) FROM p) AS width FROM p)
SELECT row_id, CAST(i AS INTEGER) AS part_no, COALESCE(parts[i], '') AS part
FROM (SELECT row_id, parts, width, unnest(range(1, width + 1)) AS i FROM q WHERE width > 1)
"""
