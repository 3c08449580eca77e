"""Toxicity scores by logistic regression trained with FTRL-Proximal.

A text's features are its distinct words, word stems, word pairs and skip-grams
(pairs with one word between them), hashed into ``2**BITS`` slots. FTRL-Proximal keeps a
learning rate per coordinate and its L1 term leaves most weights at zero, so
the model that travels to the tasks is a short sorted list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.shingles import located_words, mix, stem_hashes
from tablekit.session import ship_package

BITS = 22
TRAINING_ROWS = 10_000
TRAINING_CHARS = 20_000
#: Training texts whose words are hashed at once.
HASHED_TEXTS = 500


@dataclass
class ToxicityModel:
    """Non-zero weights by feature slot (sorted), and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Feature slots of words, stems, word pairs and skip-grams, with repeats."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    return (np.concatenate([words, stems, pairs, skips]) >> np.uint64(64 - BITS)).astype(np.int64)


def _slots(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct feature slots of each text."""
    for start in range(0, len(texts), HASHED_TEXTS):
        part = pa.array(texts[start:start + HASHED_TEXTS], pa.string())
        words, bounds, starts = located_words(part, plain=True)
        stems = stem_hashes(part, starts)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(_features(words[a:b], stems[a:b])).astype(np.int32)


def fit(rows: list[tuple[str, int]], passes: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 2.0, l2: float = 1.0) -> ToxicityModel:
    """Train on (text, 0 or 1) rows, one update per row."""
    slots = list(_slots([text for text, _ in rows]))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(0, np.abs(z[at]) - np.where(at == bias, 0, l1))
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = np.append(slots[i], bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - rows[i][1]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - rate * w
            n[at] += error * error
    used = np.flatnonzero(np.abs(z[:bias]) > l1)
    return ToxicityModel(used, weights(used), float(weights(np.array([bias]))[0]))


def spread_sample(rows: DataFrame, most: int) -> DataFrame:
    """All rows, or of more than ``most`` a share that a hash of the whole row picks.

    The share is four standard deviations short of ``most``, so the sample
    stays below it. Rows are dropped where they are read: only the sample leaves the tasks.
    """
    total = rows.count()
    if total <= most:
        return rows
    share = max(0.0, most - 4 * most**0.5) / total
    return rows.where(F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)), F.lit(1 << 32)) < int(share * (1 << 32)))


def fit_sample(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> ToxicityModel:
    """Train on at most ``rows`` labelled texts of at most ``chars`` characters.

    The sample is spread by a hash of the row, ids included, so copies of a text do not
    crowd it. Rows without text or label teach nothing; without any rows every text
    scores one half.
    """
    texts = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).where(F.char_length(text_col) <= chars)
    sample = spread_sample(texts, rows).select(F.col(text_col).alias("text"), (F.col(label_col).cast("int") > 0).cast("int").alias("label"))
    return fit(sorted((r.text, r.label) for r in sample.collect()))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << BITS, dtype=np.float32)
        known[model.slots] = model.weights
        for batch in batches:
            words, bounds, starts = located_words(batch.column("text"), plain=True)
            stems = stem_hashes(batch.column("text"), starts)
            totals = np.full(batch.num_rows, model.bias)
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                slots = _features(words[start:end], stems[start:end])
                slots = np.unique(slots[known[slots] != 0])
                totals[i] += known[slots].sum()
            scores = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score whole texts: the id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    One row per input row. Null, empty and word-less texts get the score of a
    text without known features.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = texts.mapInArrow(_score(model), "id long, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
