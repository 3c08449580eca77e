"""Column rules and the identity/phone audit.

A rule is ``(column, rule_type, params)``. Each tests the cell stripped of
Unicode white space, NULL read as ``''``:

* ``not_empty`` fails on ``''`` (reason ``empty``);
* ``email`` and ``phone`` fail when a non-empty value does not match the
  whole pattern (reason ``invalid``);
* ``range`` fails ``''`` and non-numbers (``not_a_number``), then values
  below ``min`` (``too_low``) or above ``max`` (``too_high``), bounds
  inclusive;
* ``regex`` fails when a non-empty value does not match at its start
  (``no_match``); the pattern has Python meaning.

All rules run in one pass over the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.idcheck import check_id, check_phone
from ..functions.values import strict_number, stripped_or_empty
from .browse import ROW_ID
from .clean import python_pattern_to_java

# Whole-value patterns of the email and phone rules.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}$"
PHONE_PATTERN = r"^1[3-9][0-9]{9}$"

MESSAGES = {
    "empty": "value is empty",
    "invalid": "value does not have the expected form",
    "not_a_number": "value is not a number",
    "too_low": "value is below the minimum",
    "too_high": "value is above the maximum",
    "no_match": "value does not match the pattern",
}


@dataclass(frozen=True)
class Rule:
    column: str
    rule_type: str
    params: dict = field(default_factory=dict)


def range_result(value: Column, low: float | None, high: float | None) -> Column:
    """``not_a_number``, ``too_low``, ``too_high`` or NULL for a stripped value."""
    n = strict_number(value)
    out = F.when(n.isNull(), F.lit("not_a_number"))
    if low is not None:
        out = out.when(n < F.lit(float(low)), F.lit("too_low"))
    if high is not None:
        out = out.when(n > F.lit(float(high)), F.lit("too_high"))
    return out


def failure(rule: Rule) -> Column:
    """The reason a row fails ``rule``, or NULL when it passes."""
    v = stripped_or_empty(F.col(f"`{rule.column}`"))
    t = rule.rule_type
    if t == "not_empty":
        return F.when(v == "", F.lit("empty"))
    if t == "email":
        return F.when((v != "") & ~v.rlike(EMAIL_PATTERN), F.lit("invalid"))
    if t == "phone":
        return F.when((v != "") & ~v.rlike(PHONE_PATTERN), F.lit("invalid"))
    if t == "range":
        return range_result(v, rule.params.get("min"), rule.params.get("max"))
    if t == "regex":
        pattern = python_pattern_to_java(rule.params["pattern"])
        return F.when((v != "") & ~v.rlike(f"^(?:{pattern})"), F.lit("no_match"))
    raise ValueError(f"unknown rule type {t}")


def _check_columns(df: DataFrame, rules: Sequence[Rule]) -> None:
    for r in rules:
        if r.column not in df.columns:
            raise ValueError(f"rule names unknown column {r.column}")


def failures(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """A row's failing rules, in order: rule number, column, raw value, type, reason and message."""
    _check_columns(df, rules)
    messages = F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    found = []
    for i, r in enumerate(rules, start=1):
        reason = failure(r)
        found.append(F.when(reason.isNotNull(), F.struct(
            F.lit(i).alias("rule_no"), F.lit(r.column).alias("column_name"), F.col(f"`{r.column}`").cast("string").alias("value"),
            F.lit(r.rule_type).alias("rule_type"), reason.alias("reason"),
            F.concat(F.lit(f"{r.column}: "), F.element_at(messages, reason)).alias("message"),
        )))
    return F.array_compact(F.array(*found))


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per failing (row, rule), as :func:`failures` describes it."""
    return df.select(ROW_ID, F.inline(failures(df, rules)))


def row_verdicts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row with ``passed`` and its failing rule numbers in order."""
    _check_columns(df, rules)
    failing = F.array_compact(F.array(*[F.when(failure(r).isNotNull(), F.lit(i)) for i, r in enumerate(rules, start=1)]))
    return df.withColumn("failed_rules", failing).withColumn("passed", F.size("failed_rules") == 0)


def id_phone_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check every non-blank value of ``columns`` by its length.

    18 characters: identity card; 11: mobile number; others: unknown
    (reason ``unrecognised``). One row per checked (row, column).
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), stripped_or_empty(F.col(f"`{c}`")).alias("v")) for c in columns])
    long = df.select(ROW_ID, F.inline(cells)).filter(F.col("v") != "")
    n = F.length("v")
    idc = check_id(F.col("v"))
    ph = check_phone(F.col("v"))
    return long.select(
        ROW_ID,
        "column_name",
        F.when(n == 18, F.lit("idcard")).when(n == 11, F.lit("phone")).otherwise(F.lit("unknown")).alias("kind"),
        F.when(n == 18, idc["valid"]).when(n == 11, ph["valid"]).otherwise(F.lit(False)).alias("valid"),
        F.when(n == 18, idc["reason"]).when(n == 11, ph["reason"]).otherwise(F.lit("unrecognised")).alias("reason"),
        F.when(n == 18, idc["birth_date"]).alias("birth_date"),
        F.when(n == 18, idc["sex"]).alias("sex"),
    )
