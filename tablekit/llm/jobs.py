"""Corpus preparation jobs over a folder of tables, one function (spark, tables_dir) per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.decontamination import contaminated
from tablekit.llm.language import fit_sample as fit_languages
from tablekit.llm.language import identify_languages
from tablekit.llm.licences import licence_notices
from tablekit.llm.near_duplicates import near_duplicates
from tablekit.llm.packing import pack, token_pieces
from tablekit.llm.passages import repeated_passages, without_repeats
from tablekit.llm.personal_data import CERTAIN, listed, personal_data
from tablekit.llm.sentence_pieces import decode_pieces, encode_pieces
from tablekit.llm.token_links import aligned_tokens, scored_links
from tablekit.llm.toxicity import fit_sample as fit_toxicity
from tablekit.llm.toxicity import TRAINING_ROWS, spread_sample, toxicity_scores
from tablekit.llm.vector_duplicates import near_vectors
from tablekit.session import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus, and where those were first seen."""
    docs = read_table(spark, tables_dir, "documents")
    return without_repeats(docs, repeated_passages(docs))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-equal texts, and whether it is the one kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), default_tokenizer()))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind in CERTAIN),
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # the sample is bounded, so it goes to the documents rather than they to it
    chosen = F.broadcast(spread_sample(labels, TRAINING_ROWS))
    scores = toxicity_scores(docs, fit_toxicity(docs.select("doc_id", "text").join(chosen, "doc_id")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licence_notices(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near-equal ones, its group, and whether it is the one kept."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens in two vocabularies fall together, and how common its links are."""
    aligned = aligned_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer(), default_pieces())
    named = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = scored_links(aligned.withColumn("groups_sha256", named).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of pieces, and digests of their ids and of the text read back from them."""
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), default_pieces())
    return decode_pieces(encoded, default_pieces()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
