import os

import pytest
from sentencepiece import SentencePieceProcessor

from tablekit.llm.sentence_pieces import decode_pieces, encode_pieces

#: Odd white space, markers, other scripts, byte pieces and special-token text, made up for the test.
TEXTS = [
    "", None, " ", "   ", "a", " a", "a ", "  two  spaces  ", "▁", "a▁b ▁ c", "tab\tand\r\nline\x0b\x0c", "\x00 nul\x00",
    "<s> </s> <unk> <0x41>", "漢字 あい \U0001f600‍\U0001f600", "é ﬁ ① 　wide", "don't stop-it: 12,345.67", "x" * 20_000,
    " " * 200_000 + "end", "word " * 5_000, "twice", "twice",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library(spark, path, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").union(given)
    model = SentencePieceProcessor(model_file=path)
    want = {}
    for row in docs.collect():
        ids = model.encode(row.text or "", add_eos=True)
        want[row.doc_id] = (ids, model.decode(ids))
    got = decode_pieces(encode_pieces(docs, path), path).collect()
    assert len(got) == len(want) and {r.doc_id: (r.ids, r.decoded) for r in got} == want


def test_other_columns_and_empty_tables(spark, path):
    docs = spark.createDataFrame([(None, "a b", "x", 1), ("k", None, None, 2)], "name string, body string, ids string, decoded int")
    got = decode_pieces(encode_pieces(docs, path, "name", "body", end=False), path)
    assert got.columns == ["name", "ids", "decoded"]
    assert {(r.name, r.decoded, len(r.ids)) for r in got.collect()} == {(None, "a b", 2), ("k", "", 0)}
    assert decode_pieces(encode_pieces(docs.limit(0), path, "name", "body"), path).count() == 0
