"""Text jobs over whole columns: lines, counts, case styles, search, entities.

A text splits into lines on LF or CR LF (a lone CR stays a character; ``''``
is one empty line). Trimming removes leading and trailing Unicode white
space. Lengths count code points. All of it is built from Spark's string
and array expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import strip_ws

LINE_BREAK = "\r?\n"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), LINE_BREAK, -1)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def first_copies(values: Column) -> Column:
    """Distinct elements of an array in order of first appearance.

    An array of structs: ``pos`` (0-based first place), ``value``, ``count``.
    Equal elements meet by sorting, so the work stays near linear in the
    length of the array.
    """
    tagged = F.sort_array(F.transform(values, lambda v, i: F.struct(v.alias("value"), i.alias("pos"))))

    def starts(s: Column) -> Column:
        new = lambda x, i: (i == 0) | (F.get(s, i - 1)["value"] != x["value"])
        return F.array_compact(F.transform(s, lambda x, i: F.when(
            new(x, i), F.struct(x["pos"].alias("pos"), x["value"].alias("value"), i.alias("at")))))

    def counted(s: Column, runs: Column) -> Column:
        return F.sort_array(F.transform(runs, lambda r, i: F.struct(
            r["pos"].alias("pos"), r["value"].alias("value"),
            (F.coalesce(F.get(runs, i + 1)["at"], F.size(s)) - r["at"]).cast("long").alias("count"))))

    return _bound(tagged, lambda s: _bound(starts(s), lambda runs: counted(s, runs)))


def exploded_lines(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """One row per (key, line_no) with the raw and trimmed line (line_no from 1)."""
    return df.select(key, F.posexplode(lines_of(F.col(text))).alias("__i", "raw")).select(
        key, (F.col("__i") + 1).cast("int").alias("line_no"), "raw", strip_ws("raw").alias("line")
    )


def dedupe_lines(
    text: Column,
    ignore_case: bool = False,
    trim: bool = True,
    drop_empty: bool = True,
    dedup: bool = True,
    remove_inner_space: bool = False,
) -> Column:
    """Struct of ``before_count``, ``after_count`` and the kept ``lines``.

    Steps, in order and each optional: trim lines, remove all white space
    inside them, drop empty lines, keep the first copy of each line
    (compared case-sensitively unless ``ignore_case``) in its own case.
    """
    raw = lines_of(text)
    kept = raw
    if trim:
        kept = F.transform(kept, strip_ws)
    if remove_inner_space:
        kept = F.transform(kept, lambda s: F.regexp_replace(s, r"(?U)\s+", ""))
    if drop_empty:
        kept = F.filter(kept, lambda s: s != "")
    if dedup and ignore_case:
        kept = _bound(kept, lambda k: F.transform(first_copies(F.transform(k, F.lower)), lambda c: F.get(k, c["pos"])))
    elif dedup:
        kept = F.array_distinct(kept)
    return F.struct(F.size(raw).cast("int").alias("before_count"), F.size(kept).cast("int").alias("after_count"), kept.alias("lines"))


def distinct_lines(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Distinct trimmed lines across all texts, ignoring case.

    One row per ``line_key`` (the lower-cased line) with the first copy's text,
    its ``first_<key>`` and ``first_line_no``, and ``occurrences``. The first
    copy is picked by an aggregation, so a very common line stays cheap.
    """
    lines = exploded_lines(df, key, text).filter(F.col("line") != "")
    return lines.groupBy(F.lower("line").alias("line_key")).agg(
        F.min_by(F.struct("line", key, "line_no"), F.struct(key, "line_no")).alias("__first"),
        F.count(F.lit(1)).alias("occurrences"),
    ).select(
        "line_key",
        F.col("__first.line").alias("line"),
        F.col(f"__first.{key}").alias(f"first_{key}"),
        F.col("__first.line_no").alias("first_line_no"),
        "occurrences",
    )


def text_counts(text: Column) -> dict[str, Column]:
    """Characters, non-space characters, Chinese characters, English words,
    lines and non-blank paragraphs of a text (all 0 for ``''``)."""
    t = F.coalesce(text, F.lit(""))
    return {
        "characters": F.length(t).cast("long"),
        "non_space": F.length(F.regexp_replace(t, r"(?U)\s", "")).cast("long"),
        "chinese": F.length(F.regexp_replace(t, "[^一-龥]", "")).cast("long"),
        "english_words": F.regexp_count(t, F.lit("[a-zA-Z]+")).cast("long"),
        "lines": F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, LINE_BREAK, -1))).cast("long"),
        "paragraphs": F.when(t == "", F.lit(0)).otherwise(
            F.size(F.filter(F.split(t, r"(?U)\n\s*\n", -1), lambda p: p.rlike(r"(?U)\S")))
        ).cast("long"),
    }


def words_of(line: Column) -> Column:
    """Words of an identifier: split on runs of space, ``_``, ``-``, ``.`` or
    ``/`` when present, else before each ASCII capital."""
    sep = r"[ _\-./]+"
    by_sep = F.split(line, sep, -1)
    by_caps = F.split(line, "(?=[A-Z])", -1)
    words = F.when(line.rlike(r"[ _\-./]"), by_sep).otherwise(by_caps)
    return F.filter(words, lambda w: w != "")


def _capitalized(w: Column) -> Column:
    return F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))


def case_styles(line: Column) -> dict[str, Column]:
    """lower, upper, capital, sentence, camel and snake forms of a line."""
    words = words_of(line)
    lower = F.array_join(F.transform(words, F.lower), " ")
    return {
        "lower": lower,
        "upper": F.array_join(F.transform(words, F.upper), " "),
        "capital": F.array_join(F.transform(words, _capitalized), " "),
        "sentence": F.concat(F.upper(F.substring(lower, 1, 1)), F.substring(lower, 2, 1 << 30)),
        "camel": F.concat(
            F.coalesce(F.lower(F.get(words, 0)), F.lit("")),
            F.array_join(F.transform(F.slice(words, 2, 1 << 30), _capitalized), ""),
        ),
        "snake": F.array_join(F.transform(words, F.lower), "_"),
    }


def find_pattern(find: str, use_regex: bool = False, case_sensitive: bool = False) -> str:
    """Java pattern for a find text; literal text is quoted."""
    body = find if use_regex else re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", find)
    return body if case_sensitive else "(?iu)" + body


def find_replace(text: Column, find: str, replacement: str, use_regex: bool = False, case_sensitive: bool = False) -> tuple[Column, Column]:
    """(new text, number of replacements); an empty search changes nothing."""
    if find == "":
        return text, F.lit(0).cast("long")
    pattern = find_pattern(find, use_regex, case_sensitive)
    # with a pattern, $1 names a group and $& the whole match (Java spells it $0)
    rep = replacement.replace("$&", "$0") if use_regex else replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(text, pattern, rep), F.regexp_count(text, F.lit(pattern)).cast("long")


def count_matches(text: Column, find: str, use_regex: bool = True, case_sensitive: bool = True) -> Column:
    if find == "":
        return F.lit(0).cast("long")
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(find_pattern(find, use_regex, case_sensitive))).cast("long")


# Entity patterns, as Java regular expressions. \b is spelled out as ASCII
# look-arounds and \s made Unicode-aware where a pattern uses it, so matches
# follow browser (JavaScript) semantics.
ENTITY_PATTERNS = {
    "email": r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}",
    "phone": r"1[3-9][0-9]{9}",
    "url": r"(?U)https?://[^\s<>\"{}|\\^`\[\]]+",
    "idcard": r"[0-9]{17}[0-9Xx]|[0-9]{15}",
    "ip": r"(?<![A-Za-z0-9_])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![A-Za-z0-9_])",
    "date": r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}|[0-9]{2}[-/][0-9]{1,2}[-/][0-9]{2,4}",
}


def entities(df: DataFrame, key: str, text: str = "text", types: Sequence[str] = tuple(ENTITY_PATTERNS)) -> DataFrame:
    """Distinct matches per (key, type) with first-seen ``seq`` and ``count``."""
    found = F.array(*[
        F.struct(F.lit(t).alias("type"), F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(ENTITY_PATTERNS[t]), 0).alias("m"))
        for t in types
    ])
    per_type = df.select(key, F.inline(found))
    return per_type.select(key, "type", F.posexplode(first_copies(F.col("m"))).alias("at", "c")).select(
        key, "type", F.col("c.value").alias("value"), (F.col("at") + 1).cast("int").alias("seq"), F.col("c.count").alias("count")
    )


# Sort keys of the line sorter: Chinese pinyin and stroke order come from
# the CLDR collations of Spark (ICU), length counts code points.
LINE_SORT_KEYS = {
    "pinyin": lambda line: F.collate(line, "zh"),
    "stroke": lambda line: F.collate(line, "zh_Hant"),
    "length": F.length,
}


def sort_lines(df: DataFrame, key: str, by: str = "pinyin", descending: bool = False, text: str = "text") -> DataFrame:
    """Trimmed non-empty lines of each text in a stable sort, one row per line.

    ``by`` is ``pinyin``, ``stroke``, ``length`` or ``original``. Descending
    reverses the ascending result, ties included (so among equal keys the
    later line comes first); ``original`` order is never reversed. Each text
    is sorted inside its own row.
    """
    lines = F.filter(F.transform(lines_of(F.col(text)), strip_ws), lambda s: s != "")
    if by != "original":
        if by not in LINE_SORT_KEYS:
            raise ValueError(f"unknown sort key {by}")
        ranked = F.transform(lines, lambda s, i: F.struct(LINE_SORT_KEYS[by](s).alias("rank"), i.alias("at"), s.alias("line")))
        lines = F.transform(F.sort_array(ranked, asc=not descending), lambda r: r["line"])
    return df.select(key, F.posexplode(lines).alias("at", "line")).select(
        key, (F.col("at") + 1).cast("int").alias("position"), "line"
    )
