"""Chinese financial numerals for amounts, as printed on invoices.

The integer part is read in 4-digit groups from the right; inside a group the
digits take 仟 佰 拾, and a non-zero group takes 万亿, 亿 or 万. Any run of
zeros between non-zero digits is written as one 零 and trailing zeros write
nothing. 元 follows, then 角 and 分 for non-zero first and second decimals
(later decimals are cut), or 整 when both are zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits 0-9 in financial form.
DIGITS = "零壹贰叁肆伍陆柒捌玖"
# Place units inside a 4-digit group, from the left.
PLACE_UNITS = ("仟", "佰", "拾", "")
# Group units for the four groups of a 16-digit number, from the left.
GROUP_UNITS = ("万亿", "亿", "万", "")
MAX_INTEGER_DIGITS = 16
PLAIN_AMOUNT = r"^[0-9]+(\.[0-9]+)?$"


def _digit_word(d: Column) -> Column:
    return F.substring(F.lit(DIGITS), d.cast("int") + 1, 1)


def _parts(text: Column) -> tuple[Column, Column, Column]:
    """Integer digits without leading zeros, fraction digits, and validity."""
    integer = F.regexp_replace(F.regexp_extract(text, r"^([0-9]+)", 1), "^0+", "")
    fraction = F.regexp_extract(text, r"^[0-9]+\.([0-9]+)$", 1)
    valid = F.coalesce(text.rlike(PLAIN_AMOUNT), F.lit(False)) & (F.length(integer) <= MAX_INTEGER_DIGITS)
    return integer, fraction, valid


def _words(integer: Column, fraction: Column, valid: Column) -> Column:
    padded = F.lpad(integer, MAX_INTEGER_DIGITS, "0")
    template = []
    for g, group_unit in enumerate(GROUP_UNITS):
        for j, place in enumerate(PLACE_UNITS):
            template.append(F.substring(padded, 4 * g + j + 1, 1))
            if place:
                template.append(F.lit(place))
        if group_unit:
            template.append(F.lit(group_unit))
    spelled = F.translate(F.concat(*template), "0123456789", DIGITS)
    spelled = F.regexp_replace(spelled, "零[仟佰拾]", "零")
    spelled = F.regexp_replace(spelled, "零零零零(万亿|亿|万)", "零零零零")
    spelled = F.regexp_replace(spelled, "(零+)(万亿|亿|万)", "$2$1")
    spelled = F.regexp_replace(F.regexp_replace(spelled, "零+", "零"), "^零|零$", "")
    int_words = F.when(integer == "", F.lit("零")).otherwise(spelled)
    jiao = F.substring(fraction, 1, 1)
    fen = F.substring(fraction, 2, 1)
    jiao_w = F.when((jiao != "") & (jiao != "0"), F.concat(_digit_word(jiao), F.lit("角"))).otherwise(F.lit(""))
    fen_w = F.when((fen != "") & (fen != "0"), F.concat(_digit_word(fen), F.lit("分"))).otherwise(F.lit(""))
    tail = F.when((jiao_w == "") & (fen_w == ""), F.lit("整")).otherwise(F.concat(jiao_w, fen_w))
    return F.when(valid, F.concat(int_words, F.lit("元"), tail)).otherwise(F.lit(""))


def amount_words(text: Column) -> Column:
    """Words for a plain non-negative decimal text; ``''`` when it is not one.

    ``text`` must match ``^[0-9]+(\\.[0-9]+)?$`` with at most 16 integer
    digits (after leading zeros go). The 16 padded digits are laid out with
    their place and group units and turned into numerals; a zero drops its
    place unit, an all-zero group drops its group unit, zeros just before a
    group unit move after it, every run of 零 becomes one and leading and
    trailing 零 go. Only string functions are used, so the expression
    compiles with the rest of the stage.
    """
    return _words(*_parts(text))


def with_amount_words(df: DataFrame, text: Column, name: str = "words") -> DataFrame:
    """Add ``name`` holding :func:`amount_words` of ``text``.

    The digits are parsed in a first projection, so the many places that
    read them do not each repeat the parsing.
    """
    integer, fraction, valid = _parts(text)
    staged = df.withColumns({"__tk_int": integer, "__tk_frac": fraction, "__tk_ok": valid})
    return staged.withColumn(name, _words(F.col("__tk_int"), F.col("__tk_frac"), F.col("__tk_ok"))).drop(
        "__tk_int", "__tk_frac", "__tk_ok"
    )
