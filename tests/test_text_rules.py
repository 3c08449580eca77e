"""Text jobs over the pasted texts equal line-by-line Python statements of the rules."""

import os
import re

import pytest

from tablekit.plans import pastes

WS = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
TRIM = re.compile(f"^[{WS}]+|[{WS}]+$")


def trim(s: str) -> str:
    return TRIM.sub("", s)


def lines(text: str):
    return re.split(r"\r?\n", text)


ENTITY = {
    "email": r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}",
    "phone": r"1[3-9][0-9]{9}",
    "url": r"https?://[^\s<>\"{}|\\^`\[\]]+",
    "idcard": r"[0-9]{17}[0-9Xx]|[0-9]{15}",
    "ip": r"(?<![A-Za-z0-9_])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![A-Za-z0-9_])",
    "date": r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}|[0-9]{2}[-/][0-9]{1,2}[-/][0-9]{2,4}",
}


def words(line: str):
    if re.search(r"[ _\-./]", line):
        return [w for w in re.split(r"[ _\-./]+", line) if w]
    out, buf = [], ""
    for ch in line:
        if "A" <= ch <= "Z":
            if buf:
                out.append(buf)
            buf = ch
        else:
            buf += ch
    return [w for w in out + [buf] if w]


def cap(w: str) -> str:
    return w[:1].upper() + w[1:].lower()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.paste_id: r.text for r in spark.read.parquet(os.path.join(folder, "text_pastes.parquet")).collect()}


def test_dedupe_lines(spark, folder, texts):
    got = {r.paste_id: (r.before_count, r.after_count, list(r.lines)) for r in pastes.dedupe_lines(spark, folder).collect()}
    for pid, t in texts.items():
        raw = lines(t)
        kept = list(dict.fromkeys(x for x in (trim(s) for s in raw) if x))
        assert got[pid] == (len(raw), len(kept), kept)


def test_entities(spark, folder, texts):
    got = {(r.paste_id, r.type, r.value): (r.seq, r["count"]) for r in pastes.extract_entities(spark, folder).collect()}
    want = {}
    for pid, t in texts.items():
        for kind, pattern in ENTITY.items():
            found = [m.group(0) for m in re.finditer(pattern, t)]
            for seq, value in enumerate(dict.fromkeys(found), start=1):
                want[(pid, kind, value)] = (seq, found.count(value))
    assert got == want


def test_case_styles(spark, folder, texts):
    got = {(r.paste_id, r.line_no): (r.lower, r.upper, r.capital, r.sentence, r.camel, r.snake)
           for r in pastes.change_case(spark, folder).collect()}
    want = {}
    for pid, t in texts.items():
        for no, raw in enumerate(lines(t), start=1):
            line = trim(raw)
            if not line:
                continue
            w = words(line)
            low = " ".join(x.lower() for x in w)
            want[(pid, no)] = (
                low, " ".join(x.upper() for x in w), " ".join(cap(x) for x in w), low[:1].upper() + low[1:],
                (w[0].lower() + "".join(cap(x) for x in w[1:])) if w else "", "_".join(x.lower() for x in w),
            )
    assert got == want


def test_sort_by_length(spark, folder, texts):
    got = {}
    for r in pastes.sort_lines(spark, folder).collect():
        got.setdefault(r.paste_id, {})[r.position] = r.line
    for pid, t in texts.items():
        kept = [trim(s) for s in lines(t) if trim(s)]
        want = list(reversed(sorted(kept, key=len)))
        assert [got.get(pid, {})[i] for i in range(1, len(want) + 1)] == want


WEIGHTS = [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2]


def id_verdict(value: str):
    if len(value) != 18:
        return (False, "format", None)
    v = value.upper()
    if v[17] != "10X98765432"[sum(int(c) * w for c, w in zip(v[:17], WEIGHTS)) % 11]:
        return (False, "check_digit", None)
    try:
        import datetime as dt

        dt.date(int(v[6:10]), int(v[10:12]), int(v[12:14]))
    except ValueError:
        return (False, "birth_date", None)
    return (True, None, "男" if int(v[16]) % 2 else "女")


def test_ids_in_pastes(spark, folder, texts):
    got = {(r.paste_id, r.value): (r.valid, r.reason, r.sex) for r in pastes.extract_and_check_ids(spark, folder).collect()}
    want = {}
    for pid, t in texts.items():
        for m in re.finditer(ENTITY["idcard"], t):
            want[(pid, m.group(0))] = id_verdict(m.group(0))
    assert got == want


def test_document_counts(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    want = {}
    for d in docs:
        t = d.text or ""
        row = want.setdefault(d.lang, [0, 0, 0, 0, 0, 0])
        row[0] += 1
        row[1] += len(t)
        row[2] += len(re.sub(f"[{WS}]", "", t))
        row[3] += len(re.findall("[一-龥]", t))
        row[4] += len(re.findall("[a-zA-Z]+", t))
        row[5] += len(lines(t)) if t else 0
    got = {r.lang: [r.documents, r.characters, r.non_space, r.chinese, r.english_words, r.lines]
           for r in pastes.document_text_stats(spark, folder).collect()}
    assert got == want
