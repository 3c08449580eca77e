"""Toolbox text jobs over pasted texts (``text_pastes``) and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.idcheck import check_id
from ..functions.values import free_timestamp
from ..operators import text
from ..session import read_table

KEY = "paste_id"


def _pastes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_pastes")


def _deduped(spark: SparkSession, tables_dir: str, **options: bool) -> DataFrame:
    found = _pastes(spark, tables_dir).select(KEY, text.dedupe_lines(F.col("text"), **options).alias("d"))
    return found.select(KEY, "d.before_count", "d.after_count", "d.lines")


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paste's lines trimmed, without empty lines and later copies."""
    return _deduped(spark, tables_dir)


def dedupe_lines_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paste's lines without white space, empty lines and later copies in any letter case."""
    return _deduped(spark, tables_dir, ignore_case=True, remove_inner_space=True)


def dedupe_lines_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines over all pastes ignoring case, with first place and count."""
    return text.distinct_lines(_pastes(spark, tables_dir), KEY).withColumnRenamed(f"first_{KEY}", "first_paste_id")


def text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character, word, line and paragraph counts of each paste."""
    counts = text.text_counts(F.col("text"))
    return _pastes(spark, tables_dir).select(KEY, *[c.alias(n) for n, c in counts.items()])


def document_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character, word and line counts summed per document language."""
    docs = read_table(spark, tables_dir, "documents").select("lang", "text")
    counts = text.text_counts(F.col("text"))
    names = ["characters", "non_space", "chinese", "english_words", "lines"]
    per_doc = docs.select("lang", *[counts[n].alias(n) for n in names])
    return per_doc.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"), *[F.sum(n).cast("long").alias(n) for n in names])


def change_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty pasted line in six letter-case styles."""
    lines = text.exploded_lines(_pastes(spark, tables_dir), KEY).filter(F.col("line") != "")
    styles = text.case_styles(F.col("line"))
    return lines.select(KEY, "line_no", *[c.alias(n) for n, c in styles.items()])


def find_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'example.com' replaced by 'example.org' in every paste, ignoring case."""
    new, count = text.find_replace(F.col("text"), "example.com", "example.org")
    return _pastes(spark, tables_dir).select(KEY, new.alias("text"), count.alias("replaced"))


def count_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile-number matches per paste."""
    return _pastes(spark, tables_dir).select(KEY, text.count_matches(F.col("text"), "1[3-9][0-9]{9}").alias("matches"))


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, mobiles, URLs, ids, IPs and dates found in each paste."""
    return text.entities(_pastes(spark, tables_dir), KEY)


def sort_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paste's lines by length, longest first (later line first on ties)."""
    return text.sort_lines(_pastes(spark, tables_dir), KEY, "length", descending=True)


def sort_lines_pinyin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paste's lines in Chinese pinyin order (stable)."""
    return text.sort_lines(_pastes(spark, tables_dir), KEY, "pinyin")


def sort_lines_stroke(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paste's lines in Chinese stroke order (stable)."""
    return text.sort_lines(_pastes(spark, tables_dir), KEY, "stroke")


def extract_and_check_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity-card numbers found in pastes with their check result."""
    found = text.entities(_pastes(spark, tables_dir), KEY, types=["idcard"]).select(KEY, "value")
    chk = check_id(F.col("value"))
    is18 = F.length("value") == 18
    return found.select(
        KEY, "value",
        F.when(is18, chk["valid"]).otherwise(F.lit(False)).alias("valid"),
        F.when(is18, chk["reason"]).otherwise(F.lit("format")).alias("reason"),
        F.when(is18, chk["sex"]).alias("sex"),
    )


WEEKDAYS = "日一二三四五六"


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP order dates parsed freely and printed in nine standard forms."""
    erp = read_table(spark, tables_dir, "erp_export").select("row_id", "order_date")
    ts = free_timestamp(F.col("order_date"))
    parsed = erp.select("row_id", ts.alias("ts"))
    seconds = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    epoch = F.unix_date(F.col("ts").cast("date")).cast("long") * 86400 + seconds
    return parsed.select(
        "row_id",
        F.date_format("ts", "yyyy-MM-dd").alias("iso"),
        F.date_format("ts", "yyyy/M/d").alias("slash"),
        F.date_format("ts", "yyyy年M月d日").alias("cn"),
        F.date_format("ts", "yyyy年MM月dd日").alias("cn_padded"),
        F.date_format("ts", "HH:mm:ss").alias("time"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("full"),
        F.when(F.col("ts").isNotNull(), F.concat(F.lit("星期"), F.substring(F.lit(WEEKDAYS), F.dayofweek("ts"), 1))).alias("weekday"),
        epoch.alias("epoch"),
        (epoch * 1000).alias("epoch_ms"),
    )


# Reference SQL (DuckDB) for the match count.
COUNT_MATCHES_SQL = """
SELECT paste_id, CAST(len(regexp_extract_all(text, '1[3-9][0-9]{9}')) AS BIGINT) AS matches FROM text_pastes
"""

# Reference SQL (DuckDB) for the per-paste counts; white space is the Unicode
# White_Space set.
TEXT_STATS_SQL = r"""
SELECT paste_id,
       CAST(length(text) AS BIGINT) AS characters,
       CAST(length(regexp_replace(text, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g')) AS BIGINT) AS non_space,
       CAST(length(regexp_replace(text, '[^\x{4E00}-\x{9FA5}]', '', 'g')) AS BIGINT) AS chinese,
       CAST(len(regexp_extract_all(text, '[a-zA-Z]+')) AS BIGINT) AS english_words,
       CAST(CASE WHEN text = '' THEN 0 ELSE len(string_split_regex(text, '\r?\n')) END AS BIGINT) AS lines,
       CAST(CASE WHEN text = '' THEN 0 ELSE len(list_filter(string_split_regex(text, '\n[\t\n\x0B\f\r\x{85}\p{Z}]*\n'),
            lambda p: regexp_matches(p, '[^\t\n\x0B\f\r\x{85}\p{Z}]'))) END AS BIGINT) AS paragraphs
FROM text_pastes
"""

DEDUPE_LINES_GLOBAL_SQL = r"""
WITH lines AS (
  SELECT paste_id, CAST(n AS INTEGER) AS line_no,
         regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS line
  FROM (SELECT paste_id, unnest(string_split_regex(text, '\r?\n')) AS line,
               generate_subscripts(string_split_regex(text, '\r?\n'), 1) AS n FROM text_pastes)
)
SELECT lower(line) AS line_key, arg_min(line, (paste_id, line_no)) AS line,
       arg_min(paste_id, (paste_id, line_no)) AS first_paste_id, arg_min(line_no, (paste_id, line_no)) AS first_line_no,
       count(*) AS occurrences
FROM lines WHERE line <> '' GROUP BY lower(line)
"""
