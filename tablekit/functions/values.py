"""How the workbench reads text cells.

Cells are stored as text. Operators interpret them in one of a few ways, and
each operator names the one it uses:

* empty: NULL or ``''``; white space is a value.
* blank: empty after stripping Unicode white space (tab and U+3000 included).
* loose number: the longest numeric prefix after leading ASCII spaces, 0 when
  there is none (``'12abc'`` is 12, ``'1,234'`` is 1, ``'abc'`` is 0).
* strict number: the whole stripped text is an ASCII decimal with optional
  sign, fraction and exponent (``'nan'``, ``'inf'`` and ``'1,000'`` are not).
* convert date: the first of seven day-first formats that fits the whole text.
* reconcile date: ``yyyy-M-d`` (``/`` read as ``-``), ``yyyyMMdd`` or
  ``yyyy年M月d日`` on a real calendar date.
* date shape: three patterns without a calendar check.
* free date: epochs, Chinese dates and ``-``, ``/`` or ``.`` dates with an
  optional time, as a timestamp.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+\z", "")


def stripped_or_empty(c) -> Column:
    """Stripped text with NULL read as ``''``."""
    return F.coalesce(strip_ws(c), F.lit(""))


def is_empty(c) -> Column:
    """NULL or ``''`` (never NULL itself)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_blank(c) -> Column:
    """NULL, or empty after stripping Unicode white space."""
    c = col_of(c)
    return c.isNull() | F.coalesce(c.rlike(r"(?U)^\s*\z"), F.lit(True))


def non_blank(c) -> Column:
    return ~is_blank(c)


# A decimal number with optional sign, fraction and exponent (ASCII only).
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
STRICT_NUMBER_RE = "^" + NUMBER_PATTERN + "$"
_LOOSE_PREFIX_RE = r"^[ \t\n\x0B\f\r]*(" + NUMBER_PATTERN + ")"


def loose_number(c) -> Column:
    """SQLite-style numeric reading of text as a double.

    The longest prefix after leading ASCII spaces that reads as a number, or 0
    when there is none. NULL stays NULL, so aggregates ignore it.
    """
    c = col_of(c)
    prefix = F.regexp_extract(c, _LOOSE_PREFIX_RE, 1)
    value = F.coalesce(prefix.try_cast("double"), F.lit(0.0))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(value)


def loose_prefix(c) -> Column:
    """The numeric prefix text of the loose reading ('' when there is none)."""
    return F.regexp_extract(col_of(c), _LOOSE_PREFIX_RE, 1)


def loose_decimal(c) -> Column:
    """The loose number as ``decimal(38,10)``, for sums that must not depend
    on the order of addition (NULL stays NULL; a prefix too large for the
    decimal gives NULL)."""
    c = col_of(c)
    prefix = F.regexp_extract(c, _LOOSE_PREFIX_RE, 1)
    value = F.when(prefix == "", F.lit(0).cast("decimal(38,10)")).otherwise(prefix.try_cast("decimal(38,10)"))
    return F.when(c.isNotNull(), value)


def exact_or_double(func: str, exact: Column, value: Column) -> Column:
    """Sum or average of exact decimals, or of doubles where those overflow."""
    whole = F.count(exact) == F.count(value)
    total = F.try_sum(exact) if func == "sum" else F.try_avg(exact)
    return F.coalesce(F.when(whole, total.cast("double")), getattr(F, func)(value))


def is_strict_number(c) -> Column:
    """The stripped text is wholly a finite ASCII decimal number."""
    s = strip_ws(col_of(c))
    return F.coalesce(s.rlike(STRICT_NUMBER_RE), F.lit(False))


def strict_number(c) -> Column:
    """The strict number as a double, else NULL."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(STRICT_NUMBER_RE), s.try_cast("double"))


def strict_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """The strict number as an exact decimal, else NULL."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(STRICT_NUMBER_RE), s.try_cast(f"decimal({precision},{scale})"))


def python_float_text(d: Column) -> Column:
    """Print a double the way Python's ``repr(float)`` does.

    Plain digits with at least one decimal place for magnitudes in
    [1e-4, 1e16), exponent form (``1e-05``, ``1.5e+16``) otherwise. Digits come
    from the shortest round-trip representation.
    """
    a = F.abs(d)
    plain = d.try_cast("decimal(38,20)").cast("string")
    # drop trailing zeros but keep one decimal place
    plain = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", ".0")
    # the first precision that reads back as the same value, e.g. 1e-05, 1.5e+16
    places = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda p: F.concat(F.lit("%."), p.cast("string"), F.lit("e")))
    tries = F.transform(places, lambda f: F.call_function("format_string", f, d))
    java = F.get(F.filter(tries, lambda t: t.try_cast("double") == d), F.lit(0))
    mant = F.regexp_extract(java, r"^(-?[0-9.]+)e", 1)
    exp = F.regexp_extract(java, r"e([-+]?[0-9]+)$", 1).try_cast("int")
    sci = F.concat(mant, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.when(F.abs(exp) < 10, "0").otherwise(""), F.abs(exp).cast("string"))
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d == 0, d.cast("string"))
        .when(a == float("inf"), F.when(d > 0, "inf").otherwise("-inf"))
        .when((a >= F.lit(1e-4)) & (a < F.lit(1e16)), plain)
        .otherwise(sci)
    )


# -- dates -----------------------------------------------------------------

def _fmt(s: Column, guard: str, pattern: str) -> Column:
    """The date of ``s`` when it matches ``guard`` and parses with ``pattern``.

    The regular expression pins digit counts (Spark's parser alone would take
    a five-digit year); the parse checks the calendar.
    """
    return F.when(s.rlike(guard), F.to_date(F.try_to_timestamp(s, F.lit(pattern))))


_D12 = "[0-9]{1,2}"
_Y4 = "[0-9]{4}"
_T = " [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def convert_date(c) -> Column:
    """Parse the stripped text with the first of the seven cleaning formats.

    Formats, in order: Y-m-d, Y/m/d, d/m/Y, m/d/Y, Ymd (exactly 8 digits),
    Y-m-d H:M:S, Y/m/d H:M:S. Month, day and time parts take 1 or 2 digits.
    Day-first wins, so ``03/04/2024`` is 3 April. Returns a date or NULL.
    """
    s = strip_ws(col_of(c))
    return F.coalesce(
        _fmt(s, f"^{_Y4}-{_D12}-{_D12}$", "yyyy-M-d"),
        _fmt(s, f"^{_Y4}/{_D12}/{_D12}$", "yyyy/M/d"),
        _fmt(s, f"^{_D12}/{_D12}/{_Y4}$", "d/M/yyyy"),
        _fmt(s, f"^{_D12}/{_D12}/{_Y4}$", "M/d/yyyy"),
        _fmt(s, "^[0-9]{8}$", "yyyyMMdd"),
        _fmt(s, f"^{_Y4}-{_D12}-{_D12}{_T}$", "yyyy-M-d H:m:s"),
        _fmt(s, f"^{_Y4}/{_D12}/{_D12}{_T}$", "yyyy/M/d H:m:s"),
    )


def reconcile_date(c) -> Column:
    """Parse a date the way reconciliation does.

    The stripped text with ``/`` read as ``-``: ``yyyy-M-d``, ``yyyyMMdd`` or
    ``yyyy年M月d日``, on a real date. Times, epochs and dots give NULL.
    """
    s = F.regexp_replace(strip_ws(col_of(c)), "/", "-")
    return F.coalesce(
        _fmt(s, f"^{_Y4}-{_D12}-{_D12}$", "yyyy-M-d"),
        _fmt(s, "^[0-9]{8}$", "yyyyMMdd"),
        _fmt(s, f"^{_Y4}年{_D12}月{_D12}日$", "yyyy年M月d日"),
    )


# Date shapes used by type inference; no calendar check.
DATE_SHAPE_PATTERNS = (
    r"^\d{4}[-/年]\d{1,2}[-/月]\d{1,2}日?$",
    r"^\d{1,2}[-/]\d{1,2}[-/]\d{4}$",
    r"^\d{8}$",
)


def has_date_shape(stripped: Column) -> Column:
    """True when stripped text matches one of the three date shapes."""
    pattern = "|".join(f"(?:{p.replace(chr(92) + 'd', '[0-9]')})" for p in DATE_SHAPE_PATTERNS)
    return F.coalesce(stripped.rlike(pattern), F.lit(False))


def free_timestamp(c) -> Column:
    """Parse a free-form date or time as a UTC timestamp (no zone).

    Accepted, after trimming: 10 digits (epoch seconds), 13 digits (epoch
    milliseconds), ``yyyy年M月d日`` with optional spaces, optional 日 and an
    optional ``H:m[:s]``, and ``yyyy-M-d`` with ``-``, ``/`` or ``.`` and an
    optional `` H:m[:s]`` or ``TH:m[:s]``. Impossible dates give NULL.
    """
    s = strip_ws(col_of(c))
    cn = r"^([0-9]{4})\s*年\s*([0-9]{1,2})\s*月\s*([0-9]{1,2})\s*日?(?:\s*([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$"
    dash = r"^([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$"

    def build(p: str) -> Column:
        def group(i: int) -> Column:
            return F.regexp_extract(s, "(?U)" + p, i)

        def part(i: int) -> Column:
            return F.coalesce(F.nullif(group(i), F.lit("")), F.lit("0")).cast("int")

        ts = F.try_make_timestamp_ntz(
            group(1).cast("int"), group(2).cast("int"), group(3).cast("int"), part(4), part(5), part(6).cast("decimal(16,6)")
        )
        return F.when(s.rlike("(?U)" + p), ts)

    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    epoch_s = F.when(s.rlike(r"^[0-9]{10}$"), start + F.make_dt_interval(secs=s.try_cast("decimal(18,6)")))
    epoch_ms = F.when(s.rlike(r"^[0-9]{13}$"), start + F.make_dt_interval(secs=(s.try_cast("decimal(18,0)") / 1000).cast("decimal(18,6)")))
    return F.coalesce(epoch_s, epoch_ms, build(cn), build(dash))
