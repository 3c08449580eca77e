"""Encode texts into the ids of a SentencePiece model, and decode them.

Where no piece of the model goes on past a white-space marker, a text falls
into marked words that are segmented independently of one another. Texts are
worked through many at a time: their distinct marked words make a table, each
is segmented once, and a text's ids are those of its words, joined by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablekit.llm.batches import text_slices
from tablekit.llm.shingles import text_buffers
from tablekit.session import ship_package

MARKER = "▁"
#: Text that shares one table of words, if no single text is longer.
TABLE_BYTES = 16 << 20


class Segmenter:
    """Segments texts with a model, each distinct marked word once.

    A marked word is one or more spaces and what follows up to the next space.
    A model whose pieces go on past a marker, or that changes the text first,
    gets every text as one word.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        plain = self.model.normalize(" ﬁ  a ") == f"{MARKER * 2}ﬁ{MARKER * 2}a{MARKER}"
        self._separable = plain and not crossing

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All marked words in order, and where each text's begin."""
        spaced = pc.replace_substring(texts.fill_null(""), MARKER, " ")
        spaced = pc.if_else(pc.equal(spaced, ""), "", pc.binary_join_element_wise("", spaced, " "))
        data, places = text_buffers(spaced)
        begins = np.zeros(len(data) + 1, dtype=bool)
        if self._separable:
            space = data == 32
            begins[1:-1] = space[1:] & ~space[:-1]
        begins[places] = True
        begins[-1] = True
        starts = np.flatnonzero(begins).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return words, np.searchsorted(starts, places)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and where each text's begin; a null text has none."""
        words, bounds = self._marked_words(texts)
        table = words.dictionary_encode()
        # the model puts a marker of its own before what it is given, but not before nothing
        found = self.model.encode(pc.utf8_slice_codeunits(table.dictionary, 1).to_pylist(), num_threads=1)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        starts = np.cumsum(sizes) - sizes
        flat = np.fromiter(chain(chain.from_iterable(found), [self.model.piece_to_id(MARKER)]), dtype=np.int32)
        starts[sizes == 0], sizes[sizes == 0] = len(flat) - 1, 1
        at = table.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        shift = starts[at] - (ends - sizes[at])
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, sizes[at])]
        return ids, np.append(0, ends)[bounds]


@lru_cache(maxsize=2)
def segmenter(path: str) -> Segmenter:
    return Segmenter(path)


def _encode(path: str, end: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(path)
        for batch in text_slices(batches, most=TABLE_BYTES):
            ids, bounds = own.ids(batch.column("text"))
            if end:
                ids = np.insert(ids, bounds[1:], own.model.eos_id())
                bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))], ["id", "ids"])

    return run


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", end: bool = True) -> DataFrame:
    """The id column and ``ids``: each whole text as the model encodes it, without sampling.

    One row per input row, repeated rows and null ids included. ``end`` puts
    the model's end id after every text; a null text is empty. Other columns
    are left out, whatever their names.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_encode(model, end), f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = segmenter(path).model
        for batch in batches:
            column = batch.column("ids")
            bounds = np.cumsum(np.append(0, pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)))
            ids = column.flatten().to_numpy(zero_copy_only=False)
            texts = [model.decode(ids[start:stop].tolist()) for start, stop in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return run


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the model reads from ``ids``; null ids give an empty one."""
    ship_package(encoded.sparkSession)
    rows = encoded.drop("decoded")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(_decode(model), f"{schema}, decoded string")
