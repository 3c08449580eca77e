"""Chinese financial numerals against a digit-by-digit statement of the rule."""

import random

from pyspark.sql import functions as F

from tablekit.functions.numerals import amount_words

DIGITS = "零壹贰叁肆伍陆柒捌玖"
PLACES = ["仟", "佰", "拾", ""]
GROUPS = ["万亿", "亿", "万", ""]


def spelled(text: str) -> str:
    """Each non-zero digit with its units; one 零 for each zero run between
    non-zero digits; the group unit after a group's last non-zero digit."""
    integer, _, fraction = text.partition(".")
    integer = integer.lstrip("0")
    if len(integer) > 16:
        return ""
    if not integer:
        out = "零"
    else:
        d = integer.rjust(16, "0")
        out = ""
        seen = False
        for i, ch in enumerate(d):
            if ch == "0":
                continue
            if seen and d[i - 1] == "0":
                out += "零"
            out += DIGITS[int(ch)] + PLACES[i % 4]
            rest = d[i + 1:(i // 4 + 1) * 4]
            if not rest.strip("0"):
                out += GROUPS[i // 4]
            seen = True
    out += "元"
    jiao = fraction[:1]
    fen = fraction[1:2]
    tail = ""
    if jiao and jiao != "0":
        tail += DIGITS[int(jiao)] + "角"
    if fen and fen != "0":
        tail += DIGITS[int(fen)] + "分"
    return out + (tail or "整")


def test_numerals_match_the_rule(spark):
    rng = random.Random(7)
    values = ["0", "0.0", "10", "101", "1001", "10001", "100010000", "1000000000000", "12304567", "10000001",
              "9999999999999999", "1000000000000001", "0.05", "7.10"]
    for _ in range(400):
        digits = "".join(rng.choice("0000123456789") for _ in range(rng.randint(1, 16)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 3)))
        values.append(digits + ("." + frac if frac else ""))
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.w for r in df.select("v", amount_words(F.col("v")).alias("w")).collect()}
    for v in values:
        assert got[v] == spelled(v), v
