import re

import pyarrow as pa
import pytest

from tablekit.llm.decontamination import contaminated
from tablekit.llm.licences import licence_notices
from tablekit.llm.jobs import repeated_passage_removal
from tablekit.llm.passages import repeated_passages, without_repeats
from tablekit.llm.preferences import format_preferences, turns_of
from tablekit.llm.shingles import PIECE_BYTES, located_words, word_hashes

DOCS = "doc_id long, text string"
TURNS = "array<struct<role:string,text:string>>"


def test_words_of_long_and_odd_texts(prose):
    """Equal words have equal hashes wherever they stand, also across pieces."""
    texts = [prose(200_000, 1), None, "", "A b\x0bB", "x" * (PIECE_BYTES * 3), "é É a", " end ", prose(60_000, 2)]
    words, bounds, starts = located_words(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert [int(n) for n in bounds[1:] - bounds[:-1]] == [len(e) for e in expected]
    names = [w for e in expected for w in e]
    assert len(set(zip(names, words.tolist(), strict=True))) == len(set(names)) == len(set(words.tolist()))
    again, _ = word_hashes(pa.array(["b", *texts], pa.string()).slice(1))
    assert (again == words).all()


def contained(item, text):
    sets = []
    for t in (item, text):
        words = re.findall(r"[0-9a-z]+", t.lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return len(sets[0] & sets[1]) / len(sets[0]) if sets[0] else 0


def test_contamination_equals_brute_force(spark, prose):
    items = [(n, prose(12 + 11 * n, 50 + n)) for n in range(12)] + [(90, "two words"), (91, None), (92, "")]
    docs = []
    for n in range(60):
        words, item = prose(40 + n * 60, 100 + n).split(), items[n % 12][1].split()
        if n % 3:
            docs.append((n, " ".join(words[:n * 9] + item[: len(item) - n % 5 * 3] + words[n * 9:])))
        else:
            docs.append((n, " ".join(words)))
    docs += [(70, "Two words!"), (71, None), (72, ""), (72, items[3][1])]
    want = {(d, i) for d, t in docs for i, item in items if t and item and contained(item, t) >= 0.8}
    frame, asked = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(frame, asked).collect()} == want
    assert {(r.doc_id, r.item_id) for r in contaminated(frame, asked, items_per_pass=4).collect()} == want
    assert len(want) > 25
    assert contaminated(frame, asked.limit(0)).count() == contaminated(frame.limit(0), asked).count() == 0


def test_shortest_items_in_long_documents(spark, prose):
    items = [(n, prose(5 + n % 3, 1000 + n)) for n in range(150)]
    docs = [(n, f"{prose(150, n)} {item} {prose(150, 500 + n)}") for n, item in items]
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n, _ in items}


def test_repeated_passages(spark, prose):
    passage = prose(60, 7)
    docs = [(n, f"{prose(50, n)} {passage} {prose(40, 130 + n)}") for n in range(10, 20)]
    docs += [(n, prose(150, 200 + n)) for n in range(40, 60)] + [(60, None), (61, ""), (None, passage), (62, "é. " * 30)]
    frame = spark.createDataFrame([(*d, [1]) for d in docs], DOCS + ", copied_from array<int>")
    found = {r.doc_id: r for r in without_repeats(frame, repeated_passages(frame), how="inner").collect()}
    assert {d for d in found if d != 62} == set(range(11, 20))
    for n in range(11, 20):
        text = dict(docs)[n]
        # where the text before it ends with a sentence, the passage's own first sentence repeats too
        assert found[n].copied_from[0] == 10 and 150 < found[n].removed_bytes <= len(passage) + 1
        assert text.startswith(found[n].text[:250]) and text.endswith(found[n].text[-200:])
    assert without_repeats(frame.where("doc_id > 10"), repeated_passages(frame)).count() == frame.where("doc_id > 10").count()
    assert repeated_passages(frame.limit(0)).count() == 0
    frequent, rare = (sorted(repeated_passages(frame, frequent=n).collect()) for n in (10**9, 1))
    assert frequent == rare == sorted(repeated_passages(frame, frequent=20).collect())


def test_passage_removal_returns_every_document(spark, prose, tmp_path):
    passage = prose(60, 7)
    docs = [(1, f"{passage} {prose(40, 1)}"), (2, f"{passage} {prose(40, 2)}"), (3, prose(80, 3)), (4, None), (5, "")]
    spark.createDataFrame(docs, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in repeated_passage_removal(spark, str(tmp_path)).collect()}
    assert {d: r.text for d, r in found.items() if d != 2} == {d: text for d, text in docs if d != 2}
    assert [d for d, r in found.items() if r.removed_bytes] == [2] and found[2].copied_from == [1]


@pytest.mark.parametrize("sizes", [(30, 5, 5), (5, 5, 30), (55,), (8, 8, 8)])
def test_repeated_passage_goes_whole(spark, prose, sizes):
    words = iter(prose(sum(sizes), 3).replace(".", "").split())
    passage = " ".join(" ".join(next(words) for _ in range(n)) + "." for n in sizes)
    docs = [(n, f"{prose(40, n)}. {passage} {prose(40, 50 + n)}.") for n in (1, 2)]
    frame = spark.createDataFrame(docs, DOCS)
    found = without_repeats(frame, repeated_passages(frame), how="inner").collect()
    assert [(r.doc_id, r.text) for r in found] == [(2, docs[1][1].replace(passage + " ", ""))]


@pytest.mark.parametrize("text, names", [
    ("Some prose.\nReleased under the MIT licence.\nMore.", set()), ("Some prose.\nRELEASED UNDER THE MIT LICENSE\nMore.", {"MIT"}),
    ("This work is licensed under the\nGNU General Public License, version 3.", {"GPL-3.0"}), (None, set()), ("", set()), ("all", set()),
    ("All rights reserved.\n\nLicensed under CC BY-NC 4.0.", {"All rights reserved", "CC-BY-NC-4.0"}), ("rights of all reserved seats", set()),
    ("Copyright 2024 Acme Inc. All rights reserved.", {"All rights reserved"}),
    ("é code here. This work is licensed under the GNU General Public License, version 2. See the file, all rights reserved by us.", {"GPL-2.0", "All rights reserved"}),
])
def test_licences(spark, text, names):
    found = licence_notices(spark.createDataFrame([(1, text), (None, text)], DOCS)).collect()
    assert {r.licence for r in found} == names and len(found) == 2 * len(names)
    assert all(0.8 <= r.dice <= 1 and 0 <= r.start < r.stop <= len(text.encode()) for r in found)


def test_preferences(spark):
    """Made-up chat turns."""
    hello, answer, other = ("user", "Hi é"), ("assistant", "Yes"), ("assistant", "No way")
    rows = [
        (1, [hello, answer], [hello, other, hello]), (2, [hello], [hello]), (3, None, [hello]), (4, [hello, answer], [hello]),
        (5, [(None, None)], [("", "")]), (6, [], []),
    ]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {TURNS}, rejected {TURNS}")).collect()}
    assert found[1].prompt == "<|user|>\nHi é<|end|>\n"
    assert found[1].chosen == "<|assistant|>\nYes<|end|>\n" and found[1].rejected.startswith("<|assistant|>\nNo way<|end|>\n<|user|>")
    for text, mask in ((found[1].chosen, found[1].chosen_mask), (found[1].rejected, found[1].rejected_mask)):
        assert [text[m.start:m.stop] for m in mask] == [("Yes" if text == found[1].chosen else "No way") + "<|end|>\n"]
    assert [(found[n].prompt_turns, bool(found[n].chosen), bool(found[n].rejected)) for n in range(2, 7)] == [
        (1, False, False), (0, False, True), (1, True, False), (1, False, False), (0, False, False),
    ]
    messages = spark.createDataFrame([(1, 2, "b", "y"), (1, 1, "a", "x"), (1, 1, "a", "x"), (None, 1, "a", "x"), (2, None, None, None)],
                                     "conv_id long, turn long, role string, text string")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns_of(messages).collect()} == {1: [("a", "x"), ("b", "y")], 2: [("", "")]}
