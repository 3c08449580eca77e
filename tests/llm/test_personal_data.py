import re
import time

from tablekit.llm.personal_data import listed, personal_data, redact

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def certain(text):
    """The certain kinds by their plain patterns, one match after another."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        ("email", EMAIL, lambda m: True), ("ip", IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", CARD, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))), ("phone", PHONE, lambda m: 10 <= len(digits(m)) <= 15),
    ]
    spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, ok) in enumerate(checks) for m in re.finditer(p, text or "") if ok(m)]
    return ",".join(s for _, _, s in sorted(spans))


#: Made-up personal data, right and wrong.
TEXTS = [
    None, "", "nothing here", "𝒳é mail a.b@c.de, x@y, a@b@c.d and _d@e.f_g@h.i", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.0004 9.9.9",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111  1111", "+1 (017) 555-7713 +12 +1234567890123456 ++49 30 1234567.",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', "phone 030 555 1234", "7" * 40_000, "a" * 40_000 + "@b.c", "1 " * 5_000, "+1" + "(" * 9_000,
]


def test_certain_spans_equal_plain_patterns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = personal_data(docs).select("doc_id", listed("certain").alias("certain"), listed("found").alias("found")).collect()
    assert {r.doc_id: r.certain for r in found} == {i: certain(t) for i, t in texts.items()}
    assert all(set(filter(None, r.certain.split(","))) <= set(r.found.split(",")) for r in found)
    assert "secret:" in next(r.found for r in found if r.doc_id == -8)


def test_redaction_and_odd_rows(spark):
    rows = [(1, "mail a@b.cd now", "x"), (2, None, None), (3, "clean", "a@b.cd"), (None, "no id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    clean = redact(docs, personal_data(docs))
    assert clean.columns == docs.columns
    assert {(r.doc_id, r.text, r.found) for r in clean.collect()} == {(1, "mail <email> now", "x"), *rows[1:]}
    assert personal_data(docs.limit(0)).count() == 0


def test_long_secrets_go_whole(spark):
    """Made-up credentials."""
    name, value = "abcdefghijklmnopqrstuvwxyz_password", "k3Jx9" * 120
    rows = [(1, f"set token={value} now"), (2, f"set {name}={value[:40]} now"), (3, "build: 1234-abcd-1234-abcd-x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.text for r in redact(docs, personal_data(docs)).where("doc_id < 3").collect()} == {"set <secret> now"}


def test_every_pattern_finds_personal_data(spark):
    """Made-up personal data, with and without words that name it."""
    texts = {
        "phone 030 555 1234": "phone <local_phone>", "ask ann (at) example (dot) com. Thanks": "ask <address>. Thanks",
        "AWS_SECRET_ACCESS_KEY=k3Jx9k3Jx9k3Jx9k3Jx9": "<secret>", "account 1234567890": "account <number>",
        # known only by the format that they share with many named ones
        "or 040 555 9876": "or <local_phone>", "hidden_word=a1b2c3d4e5f6a7b8c9": "<secret>",
        "scores 12.5 [at] 3.50": "scores 12.5 [at] 3.50", "discard 123456789012": "discard 123456789012",
    }
    more = [f"phone 030 555 {n}" for n in range(1000, 1030)] + [f"password=a1b2c3d4e5f6a7b8{n}" for n in range(10, 40)]
    more += [f"row {n}" for n in range(100_000_000_000, 100_000_000_030)]
    docs = spark.createDataFrame(list(enumerate([*texts, *more])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs, personal_data(docs)).collect()}
    assert [clean[n] for n in range(len(texts))] == list(texts.values())


def test_many_spans_in_one_text(spark):
    """Made-up numbers and addresses, tens of thousands in one text."""
    parts = [("phone 030 555 1234, ", "phone <local_phone>, "), ("é a@b.cd ", "é <email> "), ("x" * 9_000 + " ", "x" * 9_000 + " ")]
    order = [0, 1] * 15_000 + [2] + [1, 0] * 600 + [2, 2, 1]
    docs = spark.createDataFrame([(1, "".join(parts[n][0] for n in order)), (2, "phone 030 555 9999")], "doc_id long, text string")
    began = time.monotonic()
    clean = {r.doc_id: r.text for r in redact(docs, personal_data(docs)).collect()}
    assert clean == {1: "".join(parts[n][1] for n in order), 2: "phone <local_phone>"}
    assert time.monotonic() - began < 60
