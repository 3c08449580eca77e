"""A corpus made ready for training, stage by stage.

Every stage takes the documents that the one before it kept, is written as
Parquet and read again, and works on whole texts. All but the last return the
columns of the documents. What a stage finds belongs to a row's id and text
together, so rows without an id and different texts under one id are judged
each by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.decontamination import contaminated
from tablekit.llm.jobs import default_tokenizer
from tablekit.llm.language import UNKNOWN, fit_sample, identify_languages
from tablekit.llm.near_duplicates import near_duplicates
from tablekit.llm.packing import pack, token_pieces
from tablekit.llm.personal_data import personal_data, redact
from tablekit.session import cut_lineage, read_table

LEAST_SHARE = 0.35
#: Least similarity of near-equal documents, and the bands by which such a pair meets with all but one chance in ten thousand.
NEAR_PERCENT, NEAR_BANDS = 80, 24
ROW = "_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a key of each row's id and text; only rows that repeat both share one."""
    text = F.col("text").cast("string")
    return docs.withColumn(ROW, F.xxhash64(F.col("doc_id").isNull(), "doc_id", text.isNull(), text))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words fit no language well enough to lead clearly."""
    rows = _keyed(docs)
    found = identify_languages(rows, fit_sample(docs), id_col=ROW)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return rows.join(kept.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_semi").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal ones, the one with the smallest id.

    Of rows that repeat both id and text one stays.
    """
    rows = _keyed(docs)
    groups = near_duplicates(rows, id_col=ROW, percent=NEAR_PERCENT, bands=NEAR_BANDS).select(ROW, "component_id").distinct()
    members = rows.select(ROW, "doc_id").distinct().join(groups, ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first")[ROW].alias(ROW))
    return rows.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _keyed(docs)
    leaks = contaminated(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW).select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    rows = _keyed(docs)
    clean = redact(rows, personal_data(rows, id_col=ROW), id_col=ROW)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
