"""Passages that repeat across documents: all but the first copy are removed.

A run is one or more consecutive sentences with at least ``MIN_WORDS`` words.
The shortest run that begins at each sentence and the shortest that ends with
it are hashed: together they cover every sentence of any longer repeated
passage, and reach no further. The hashes are joined over the whole corpus, and
the sentences under any run but its first are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.shingles import located_words, mix, text_buffers
from tablekit.session import cut_lineage, ship_package

MIN_WORDS = 20
#: A span that holds more than one of this many rows is joined by broadcast, not in one task.
FREQUENT = 1000
_SPANS = "doc_id long, span long, start long, stop long"


def _sentence_starts(data: np.ndarray, places: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Indexes of the words that begin a sentence: after ``.!?`` with white space, or on a new line."""
    first, last = int(places[0]), int(places[-1])
    text = data[first:last]
    stop = (text == 46) | (text == 33) | (text == 63)
    stop[:-1] &= (text[1:] == 32) | ((text[1:] >= 9) & (text[1:] <= 13))
    ends = np.flatnonzero(stop | (text == 10)) + first
    return np.union1d(np.searchsorted(starts, ends), bounds[:-1])


def _runs(words: np.ndarray, sentences: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shortest long-enough runs from and up to each sentence, their first sentences and the ones after them.

    ``sentences`` are the first words of one text's sentences, and its end.
    """
    place = np.arange(len(words), dtype=np.uint64)
    ends = np.searchsorted(sentences, sentences[:-1] + least)
    ends = ends[ends < len(sentences)]  # later sentences have too little text after them
    firsts = np.searchsorted(sentences, sentences[1:] - least, side="right") - 1
    back_ends = np.flatnonzero(firsts >= 0) + 1  # earlier sentences have too little text before them
    size = len(sentences)
    pairs = np.unique(np.concatenate([np.arange(len(ends)) * size + ends, firsts[back_ends - 1] * size + back_ends]))
    firsts, ends = pairs // size, pairs % size
    begin, end = sentences[firsts], sentences[ends]
    step = np.uint64(0x9E3779B97F4A7C15)
    # a sum over words that depends on order but not on where the run lies: a polynomial's prefix sums
    power = np.ones(len(words) + 1, dtype=np.uint64)
    power[1:] = step
    power = np.multiply.accumulate(power)
    back = np.ones(len(words) + 1, dtype=np.uint64)
    back[1:] = np.uint64(pow(int(step), -1, 2**64))
    back = np.multiply.accumulate(back)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * power[place.astype(np.int64)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64)), firsts, ends


def _spans(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, places = text_buffers(batch.column("text"))
            words, bounds, starts = located_words(batch.column("text"), plain=True)
            begins = _sentence_starts(data, places, starts, bounds)
            cuts = np.searchsorted(begins, bounds)
            docs, spans, low, high = [], [], [], []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                first, last = bounds[i], bounds[i + 1]
                if doc is None or last - first < least:
                    continue
                sentences = np.append(begins[cuts[i]:cuts[i + 1]], last)
                found, firsts, ends = _runs(words[first:last], sentences - first, least)
                if len(found):
                    at = np.append(starts[sentences[:-1]], places[i + 1]) - places[i]
                    docs.append(np.full(len(found), doc))
                    spans.append(found.view(np.int64))
                    low.append(at[firsts])
                    high.append(at[ends])
            columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in (docs, spans, low, high)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "span", "start", "stop"])

    return run


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = MIN_WORDS, frequent: int = FREQUENT,
) -> DataFrame:
    """Runs of sentences that stand earlier in the corpus too.

    Earlier is by document id, then by position. Returns doc_id, ``start`` and
    ``stop`` (bytes of the UTF-8 text) and ``first_doc_id``, where the first
    copy stands. Rows that repeat an id are one document. Rows without an id or
    text have no passages.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    spans = cut_lineage(texts.mapInArrow(_spans(least), _SPANS), "spans")
    firsts = spans.groupBy("span").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"),
        F.count(F.lit(1)).alias("copies"),
    ).where("first <> last").select("span", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("at"), "copies")
    # fewer than `frequent` spans can each hold more than one of `frequent` rows, so those fit a broadcast
    often = F.col("copies") > spans.count() / frequent
    tagged = spans.join(F.broadcast(firsts.where(often)), "span", "left")
    hot = tagged.where("copies is not null").drop("copies")
    others = tagged.where("copies is null").select(*spans.columns).join(firsts.where(~often).drop("copies"), "span")
    later = (F.col("doc_id") != F.col("first_doc_id")) | (F.col("start") != F.col("at"))
    return hot.unionByName(others).where(later).select("doc_id", "start", "stop", "first_doc_id")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the byte ranges listed beside each text."""
    for batch in batches:
        texts, removed = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            if text is None or not ranges:
                texts.append(text)
                removed.append(0)
                continue
            data, kept, at = text.encode(), [], 0
            for start, stop in sorted((r["start"], r["stop"]) for r in ranges):
                kept.append(data[at:max(at, start)])
                at = max(at, stop)
            kept.append(data[at:])
            left = b"".join(kept)
            texts.append(left.decode())
            removed.append(len(data) - len(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), batch.column("copied_from")],
            ["doc_id", "text", "removed_bytes", "copied_from"],
        )


def without_repeats(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: str = "left") -> DataFrame:
    """Cut ``passages`` from the documents.

    Returns doc_id, the remaining ``text``, ``removed_bytes`` and the sorted
    ids that the removed copies were first seen in. ``how="inner"`` returns
    only documents that lose text.
    """
    ranges = passages.groupBy("doc_id", "start").agg(F.max("stop").alias("stop"), F.min("first_doc_id").alias("first"))
    ranges = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges"), F.sort_array(F.collect_set("first")).alias("copied_from")
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(ranges, "doc_id", how).mapInArrow(
        _cut, "doc_id long, text string, removed_bytes long, copied_from array<long>"
    )
