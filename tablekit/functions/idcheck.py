"""Checks for resident identity-card numbers and mainland mobile numbers.

An 18-character id is 17 digits and a check character: the digits weighted
by 7 9 10 5 8 4 2 1 6 3 7 9 10 5 8 4 2, summed, taken mod 11, index
``10X98765432``. Digits 7..14 are the birth date; digit 17 is odd for men.
A mobile number is 11 digits starting with 1 and a second digit 3-9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first 17 digits of an 18-character id.
ID_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
# Check character by weighted sum mod 11.
ID_CHECK_CHARS = "10X98765432"
ID_FORMAT = r"^[0-9]{17}[0-9X]$"
PHONE_FORMAT = r"^1[0-9]{10}$"
PHONE_PREFIX = r"^1[3-9][0-9]{9}$"


def id_check_char(value: Column) -> Column:
    """Expected check character of an 18-character id (first 17 digits)."""
    total = F.aggregate(
        F.sequence(F.lit(0), F.lit(16)),
        F.lit(0),
        lambda acc, i: acc + F.substring(value, i + 1, 1).cast("int") * F.get(F.array(*[F.lit(w) for w in ID_WEIGHTS]), i),
    )
    return F.substring(F.lit(ID_CHECK_CHARS), (total % 11) + 1, 1)


def id_birth_date(value: Column) -> Column:
    """Digits 7..14 as a real calendar date, else NULL."""
    return F.to_date(F.try_to_timestamp(F.substring(value, 7, 8), F.lit("yyyyMMdd")))


def check_id(value: Column) -> Column:
    """Struct ``(valid, reason, birth_date, sex)`` for an 18-character id.

    ``value`` is upper-cased first. Reasons in order: ``format``,
    ``check_digit``, ``birth_date``; valid ids have reason NULL.
    """
    v = F.upper(value)
    birth = id_birth_date(v)
    reason = (
        F.when(~F.coalesce(v.rlike(ID_FORMAT), F.lit(False)), F.lit("format"))
        .when(F.substring(v, 18, 1) != id_check_char(v), F.lit("check_digit"))
        .when(birth.isNull(), F.lit("birth_date"))
    )
    sex = F.when(F.substring(v, 17, 1).cast("int") % 2 == 1, F.lit("男")).otherwise(F.lit("女"))
    return F.struct(
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(reason.isNull(), birth).alias("birth_date"),
        F.when(reason.isNull(), sex).alias("sex"),
    )


def check_phone(value: Column) -> Column:
    """Struct ``(valid, reason)`` for an 11-character mobile number."""
    reason = (
        F.when(~F.coalesce(value.rlike(PHONE_FORMAT), F.lit(False)), F.lit("format"))
        .when(~value.rlike(PHONE_PREFIX), F.lit("prefix"))
    )
    return F.struct(reason.isNull().alias("valid"), reason.alias("reason"))
