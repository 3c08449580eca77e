"""Personal data in texts: candidate spans judged by gradient-boosted trees.

Four kinds are certain once their checks pass: e-mail addresses, IPv4
addresses, card numbers and international phone numbers. High-recall patterns
propose further spans that may overlap: credentials, written-out addresses,
local phone numbers and long numbers. Boosted trees judge every proposal by its
format and its context: whether it is named (a credential's name, the form of a
mail domain, a word such as "phone" or "account" before it) and what it follows.

The trees learn from proposals that are named or lie within a certain span. Each
is shown twice, once with its name hidden, so that spans without one are judged
by the company that their format keeps. Each pattern gets the lowest threshold
that keeps the wanted precision on texts kept out of the training. Every step is
a DataFrame or SQL expression whose time grows in line with the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.session import cut_lineage

_USER = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Certain kinds. A match begins where its run of characters does, or where the
#: match before it ended, so long runs are read once.
CERTAIN = {
    "email": rf"(?:\G|(?<!{_USER})){_USER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "secret": r"(?<![A-Za-z_])[A-Za-z_]{3,}+ ?[=:] ?[\"']?[A-Za-z0-9+/_-]{16,}+[\"']?",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,64}+(?:(?:\.(?! )| \. ?| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,64}+)+",
    "local_phone": r"(?<![0-9.+-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])",
    "number": r"(?<![0-9+.-])[0-9](?:[ -]?[0-9]){8,33}+(?![0-9])",
}
_KINDS = [*CERTAIN, *PROPOSED]
_CREDENTIAL = "(?i)(?:token|secret|password|passwd|pwd|api_?key|(?:^|_)(?:key|auth))(?:_|$)"
_BEFORE = {
    "local_phone": "(?i)(?:phone|(?<![a-z])(?:tel|mobile|call|fax))(?: (?:number|no))?[^a-z]{0,4}$",
    "number": "(?i)(?:(?<![a-z])(?:credit)?card|account|iban|visa)(?: (?:number|no))?[^a-z]{0,4}$",
}
FEATURES = ["generator", "digits", "letters", "breaks", "touching", "marked", "named"]
CONTEXT = 15
#: One text in so many sets the thresholds and is not learned from.
HELD_OUT = 4
#: The trees' own score counts as much as so many held-out spans, which matters where those are few.
TRUST = 10
_SPAN = "start int, rank int, stop int, kind string, " + ", ".join(f"{name} int" for name in FEATURES)
_RUN = 256
_CHUNK = 8192
_FOUND = "_spans_to_redact"


def _runs(values: Column) -> Column:
    """An array cut into arrays of bounded length.

    Spark copies what a fold has gathered at every step, so long arrays are
    folded run by run.
    """
    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), F.lit(_RUN))
        return F.transform(starts, lambda i: F.slice(whole, i + 1, _RUN))

    return F.transform(F.array(values), cut)[0]


def _running(values: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Each value's result of ``step(result before it, value)``, beginning from ``first``."""
    def follow(state: Column, run: Column) -> Column:
        return F.aggregate(
            run, F.array(state["last"]), lambda results, value: F.concat(results, F.array(step(F.element_at(results, -1), value))),
            lambda results: F.struct(F.element_at(results, -1).alias("last"), F.concat(state["all"], F.slice(results, 2, _RUN)).alias("all")),
        )

    start = F.struct(first.alias("last"), F.slice(F.array(first), 2, 1).alias("all"))
    return F.aggregate(_runs(values), start, follow, lambda state: state["all"])


def _located(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their code points and the characters before them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
    place = "struct<start:int,stop:int,value:string,before:string>"

    def step(last: Column, part: Column) -> Column:
        start = last["stop"] + F.char_length(part["gap"])
        before = F.substring(F.concat(last["before"], F.substring(last["value"], -CONTEXT, CONTEXT), part["gap"]), -CONTEXT, CONTEXT)
        return F.struct(start.alias("start"), (start + F.char_length(part["value"])).alias("stop"), part["value"].alias("value"), before.alias("before"))

    first = F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("value"), F.lit("").alias("before"))
    return F.when(text.rlike(pattern), _running(between, first, step)).otherwise(F.array().cast(f"array<{place}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of payment card numbers: from the right, every second digit doubled."""
    def weigh(digit: Column, place: Column) -> Column:
        value = F.coalesce(digit.try_cast("int"), F.lit(0))
        return F.when(place % 2 == 0, value).otherwise(value * 2 - F.when(value > 4, 9).otherwise(0))

    weighed = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(weighed, F.lit(0), lambda total, value: total + value) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    size = F.char_length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.when(size.between(14, 19), _luhn(_digits(value))).otherwise(False),
        "phone": size.between(10, 15),
    }[kind]


def _named(kind: str, value: Column, before: Column) -> Column:
    """Whether a proposed span's name, ending or the words before it say that it is personal."""
    if kind == "secret":
        return F.regexp_extract(value, "^[A-Za-z_]++", 0).rlike(_CREDENTIAL)
    return value.rlike("[^A-Za-z][A-Za-z]{2,}$") if kind == "address" else before.rlike(_BEFORE[kind])


def _span(kind: str, span: Column, **features: Column) -> Column:
    place = F.lit(_KINDS.index(kind))
    parts = {"start": span["start"], "rank": F.lit(int(kind in PROPOSED)), "stop": span["stop"], "kind": F.lit(kind), "generator": place}
    parts |= {name: features.get(name, F.lit(0)).cast("int") for name in FEATURES if name != "generator"}
    return F.struct(*(column.alias(name) for name, column in parts.items()))


def _certain(text: Column, kind: str) -> Column:
    return F.transform(F.filter(_located(text, CERTAIN[kind]), lambda s: _passes(kind, s["value"])), lambda s: _span(kind, s))


def _proposals(text: Column, kind: str) -> Column:
    """Spans that a pattern proposes, with their features."""
    def describe(span: Column) -> Column:
        value, before = span["value"], span["before"]
        return _span(
            kind, span, digits=F.least(F.char_length(_digits(value)), F.lit(24)),
            letters=F.least(F.char_length(F.regexp_replace(value, "[^A-Za-z]", "")) / 4, F.lit(12)),
            breaks=F.least(F.regexp_count(value, F.lit("[ ().-]")), F.lit(6)),
            touching=before.rlike("[A-Za-z0-9]$"), marked=before.rlike("[:=#] ?$"), named=_named(kind, value, before),
        )

    return F.transform(_located(text, PROPOSED[kind]), describe)


def _with_cover(spans: Column) -> Column:
    """Sorted spans as (span, covered): whether a certain span shares characters with each."""
    def since(last: Column, span: Column) -> Column:
        reach = F.greatest(last["edge"], F.when(span["rank"] == 0, span["stop"]))
        return F.struct(span.alias("span"), reach.alias("edge"), (last["edge"] > span["start"]).alias("covered"))

    def until(last: Column, item: Column) -> Column:
        span = item["span"]
        edge = F.when(span["rank"] == 0, span["start"]).otherwise(last["edge"])
        return F.struct(span.alias("span"), edge.alias("edge"), (item["covered"] | (last["edge"] < span["stop"])).alias("covered"))

    def first(edge: int) -> Column:
        return F.struct(F.lit(None).cast(f"struct<{_SPAN.replace(' ', ':').replace(',:', ',')}>").alias("span"), F.lit(edge).alias("edge"), F.lit(False).alias("covered"))

    return F.reverse(_running(F.reverse(_running(spans, first(0), since)), first(2**31 - 1), until))


def _tree(lines: Iterator[str]) -> dict | float:
    """One tree of a model's printed form, as nested (feature, threshold, low, high)."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.split()[-1])
    feature, threshold = re.match(r"If \(feature (\d+) <= ([-\d.Ee]+)\)", line).groups()
    low = _tree(lines)
    next(lines)
    return {"feature": FEATURES[int(feature)], "threshold": float(threshold), "low": low, "high": _tree(lines)}


def _vote(tree: dict | float, span: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    return F.when(span[tree["feature"]] <= tree["threshold"], _vote(tree["low"], span)).otherwise(_vote(tree["high"], span))


class SpanModel:
    """Boosted trees as (weight, tree) pairs, and a score threshold per pattern."""

    def __init__(self, trees: list[tuple[float, dict | float]], thresholds: dict[int, float]) -> None:
        self.trees, self.thresholds = trees, thresholds

    def score(self, span: Column) -> Column:
        total = sum((_vote(tree, span) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))

    def selects(self, span: Column) -> Column:
        chosen = F.lit(False)
        for generator, threshold in self.thresholds.items():
            chosen = chosen | ((span["generator"] == generator) & (self.score(span) >= threshold))
        return chosen


def fit_spans(proposals: DataFrame, precision: float = 0.9, trees: int = 8) -> SpanModel:
    """Train on all proposed spans, counted by their features.

    ``proposals`` has the features, ``covered`` (a certain span shares
    characters with it) and ``held_out`` (it only helps to set thresholds). The
    counts have a few hundred rows whatever the number of texts. A pattern
    without held-out spans gets the threshold 0.5.
    """
    personal = (F.col("covered") | (F.col("named") == 1)).cast("double")
    table = proposals.groupBy(*FEATURES, "held_out", personal.alias("label")).agg(F.count("*").cast("double").alias("weight"))
    table = cut_lineage(table, "span_features")
    hidden = table.withColumn("named", F.lit(0))
    learned = table.union(hidden).where("NOT held_out")
    if learned.select("label").distinct().count() < 2:
        learned = table.union(hidden)
    if learned.select("label").distinct().count() < 2:
        # spans of one sort only: all are personal, or none is
        all_personal = learned.where("label = 1").count() > 0
        return SpanModel([], dict.fromkeys(range(len(CERTAIN), len(_KINDS)), 0.5 if all_personal else 1.1))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned)
    fitted = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.5, weightCol="weight", seed=3, minInstancesPerNode=1).fit(rows)
    lines = iter(fitted.toDebugString.splitlines()[1:])
    model = SpanModel([], dict.fromkeys(range(len(CERTAIN), len(_KINDS)), 0.5))
    for line in lines:
        if found := re.match(r"\s*Tree \d+ \(weight ([-\d.Ee]+)\)", line):
            model.trees.append((float(found[1]), _tree(lines)))
    score = F.round(model.score({f: F.col(f) for f in FEATURES}), 6).alias("score")
    levels = hidden.where("held_out").groupBy("generator", score).agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("good"))
    seen: dict[int, tuple[float, float, bool]] = {}
    for row in levels.orderBy("generator", F.desc("score")).toLocalIterator():
        good, total, kept = seen.get(row.generator, (0.0, 0.0, True))
        good, total = good + row.good, total + row.n
        precise = good + TRUST * row.score >= precision * (total + TRUST)
        if precise:
            model.thresholds[row.generator] = 0.0
        elif kept:
            # just above the first level that costs too much precision
            model.thresholds[row.generator] = max(model.thresholds[row.generator], row.score + 1e-6)
        seen[row.generator] = good, total, precise
    return model


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Find personal data in whole texts.

    Returns the id, ``certain`` and ``found`` per input row: arrays of (start,
    place of the kind, kind, stop) in code points, sorted. ``found`` holds the
    certain spans and the proposals that the model selects. Null and empty texts
    have none. Repeated rows each get their own result, and other columns play no
    part. Without a model, one is trained on these documents.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    spans = F.concat(*(_certain(text, kind) for kind in CERTAIN), *(_proposals(text, kind) for kind in PROPOSED))
    rows = cut_lineage(rows.select("id", _with_cover(F.sort_array(spans)).alias("spans")), "spans")
    if model is None:
        held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
        proposals = rows.select(held_out.alias("held_out"), F.explode("spans").alias("item")).where("item.span.rank = 1")
        model = fit_spans(proposals.select("held_out", "item.covered", "item.span.*"))

    def chosen(keep: Callable[[Column], Column]) -> Column:
        kept = F.filter("spans", keep)
        return F.sort_array(F.transform(kept, lambda i: F.struct(
            i["span"]["start"].alias("start"), i["span"]["generator"].alias("place"), i["span"]["kind"].alias("kind"), i["span"]["stop"].alias("stop")
        )))

    certain = lambda i: i["span"]["rank"] == 0
    return rows.select(
        F.col("id").alias(id_col), chosen(certain).alias("certain"),
        chosen(lambda i: certain(i) | (~i["covered"] & model.selects(i["span"]))).alias("found"),
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redact(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace found spans in the texts by their kind in angle brackets.

    ``spans`` is the result of :func:`personal_data`; the other columns stay.
    Where spans overlap, the first names the stretch that they cover together.
    """
    text = F.col(text_col)

    def step(last: Column, span: Column) -> Column:
        # reading from a chunk near the span spares counting characters from the start of the text
        at, limit = last["at"], last["base"] + _CHUNK
        between = F.when(span["start"] <= limit, F.substring(last["chunk"], at - last["base"] + 1, span["start"] - at)).otherwise(
            F.substring(text, at + 1, span["start"] - at)
        )
        after = F.greatest(at, span["stop"])
        mark = F.when(span["start"] >= at, F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(
            after.alias("at"), F.when(after <= limit, last["base"]).otherwise(after).alias("base"),
            F.when(after <= limit, last["chunk"]).otherwise(F.substring(text, after + 1, F.lit(_CHUNK))).alias("chunk"),
            F.concat(last["clean"], mark).alias("clean"),
        )

    def follow(state: Column, run: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), state["at"].alias("base"), F.substring(text, state["at"] + 1, F.lit(_CHUNK)).alias("chunk"), F.lit("").alias("clean"))
        return F.aggregate(run, begin, step, lambda s: F.struct(s["at"].alias("at"), F.concat(state["parts"], F.array(s["clean"])).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    own = spans.where(F.size("found") > 0).select(F.col(id_col), F.col("found").alias(_FOUND)).dropDuplicates([id_col])
    joined = docs.join(own, id_col, "left")
    clean = F.when(F.col(_FOUND).isNull(), text).otherwise(F.aggregate(_runs(F.col(_FOUND)), start, follow, rest))
    return joined.withColumn(text_col, clean).select(*docs.columns)
