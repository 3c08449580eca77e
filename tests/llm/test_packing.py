import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablekit.llm.packing import pack, plan_sequences, sequences, token_pieces

#: Odd white space, other scripts, marks and special-token text, made up for the test.
TEXTS = [
    "It's  a\n\n test　\x1c x\x85y 12ab, don't!", "<|endoftext|> is text", "", None, "é ü 漢字 ​ \U0001f600", " lead", "trail \n ", "word " * 5000,
    "x" * 9000, "\n" * 100, "a  b\t\tc \r\n d",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_and_places(spark, path, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").union(given)
    tokenizer = Tokenizer.from_file(path)
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    packed = pack(token_pieces(docs, path, with_ids=True))
    rows = packed.collect()
    for doc, tokens in ids.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == tokens
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    used = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    total = sum(map(len, ids.values()))
    assert max(used.values()) <= 2048 and len(used) <= -(-total // 2048) + 1
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert {s: len(i) for s, i in whole.items()} == used
    assert pack(token_pieces(docs.limit(0), path)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_holds_every_piece(seed):
    random = np.random.default_rng(seed)
    counts = {int(length): int(n) for length, n in zip(random.integers(1, 101, 60), random.integers(0, 1000, 60), strict=True)}
    bins = plan_sequences(counts, 100)
    placed = {}
    for b in bins:
        assert sum(length * copies for length, copies in b.slots) == 100 - b.room and b.room >= 0
        for length, copies in b.slots:
            placed[length] = placed.get(length, 0) + copies * b.count
    assert placed == {length: n for length, n in counts.items() if n}
