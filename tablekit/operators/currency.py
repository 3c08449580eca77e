"""Currency conversion against a rate table (units of CNY per currency unit).

The rate table holds one row per ISO code; it is broadcast only after its
size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.values import strip_ws


def currency_code(c: Column) -> Column:
    """Stripped, upper-cased currency text."""
    return F.upper(strip_ws(c))


def with_rate(df: DataFrame, rates: DataFrame, code: Column, name: str = "rate_to_cny") -> DataFrame:
    """Left join the rate of ``code`` (exact match) as column ``name``."""
    r = small_side(rates.select(F.col("currency").alias("__cur"), F.col("rate_to_cny").alias(name)))
    return df.withColumn("__code", code).join(r, F.col("__code") == F.col("__cur"), "left").drop("__code", "__cur")


def target_rate(rates: DataFrame, target: str) -> float:
    """The CNY rate of one currency (a single number)."""
    row = rates.filter(F.col("currency") == target).select("rate_to_cny").first()
    if row is None:
        raise ValueError(f"no rate for {target}")
    return float(row.rate_to_cny)


def to_currency(df: DataFrame, rates: DataFrame, amount: Column, code: Column, target: str = "USD") -> DataFrame:
    """Convert ``amount`` from ``code`` to ``target`` through CNY rates.

    Adds ``converted`` (rounded to 2 places) and ``cross_rate`` (rate of the
    source over the target, 4 places); both NULL when the code is unknown.
    """
    target_value = F.lit(target_rate(rates, target))
    joined = with_rate(df, rates, code, "__rate")
    return (joined.withColumn("converted", F.round(amount * F.col("__rate") / target_value, 2))
            .withColumn("cross_rate", F.round(F.col("__rate") / target_value, 4)).drop("__rate"))
