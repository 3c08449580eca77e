"""Validation and health jobs over the customer contact sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import stripped_or_empty
from ..operators import profile, validate
from ..operators.validate import Rule
from ..session import read_table

CONTACT_RULES = (
    Rule("name", "not_empty"),
    Rule("email", "email"),
    Rule("phone", "phone"),
    Rule("credit_limit", "range", {"min": 0, "max": 500000}),
    Rule("id_number", "regex", {"pattern": r"\d{6}(19|20)\d{2}"}),
)


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_sheet")


def validate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation of the contact sheet."""
    return validate.violations(_contacts(spark, tables_dir), CONTACT_RULES)


def validate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit limits checked against 0..500000, failures told apart."""
    df = _contacts(spark, tables_dir)
    result = F.coalesce(validate.range_result(stripped_or_empty(F.col("credit_limit")), 0, 500000), F.lit("ok"))
    return df.select("row_id", "credit_limit", result.alias("result"))


def check_id_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of identity-card and mobile numbers."""
    return validate.id_phone_audit(_contacts(spark, tables_dir), ["id_number", "phone"])


def quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health report of every contact sheet column."""
    return profile.quality_check(_contacts(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact sheet health report in one row."""
    df = _contacts(spark, tables_dir)
    return profile.quality_summary(profile.quality_check(df), F.lit(df.count()).cast("long"))


# Reference SQL (DuckDB) for the range check; white space is the Unicode
# White_Space set, numbers are whole-text ASCII decimals.
VALIDATE_RANGE_SQL = r"""
WITH s AS (
  SELECT row_id, credit_limit,
         regexp_replace(COALESCE(credit_limit, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS v
  FROM contact_sheet
), n AS (
  SELECT row_id, credit_limit,
         CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS x
  FROM s
)
SELECT row_id, credit_limit,
       CASE WHEN x IS NULL THEN 'not_a_number' WHEN x < 0 THEN 'too_low' WHEN x > 500000 THEN 'too_high' ELSE 'ok' END AS result
FROM n
"""

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _strip(column: str) -> str:
    return "regexp_replace(COALESCE(" + column + ", ''), '^" + _WS + "+|" + _WS + "+$', '', 'g')"


CHECK_ID_PHONE_SQL = f"""
WITH v AS (
  SELECT row_id, 'id_number' AS column_name, {_strip('id_number')} AS v FROM contact_sheet
  UNION ALL
  SELECT row_id, 'phone' AS column_name, {_strip('phone')} AS v FROM contact_sheet
), c AS (
  SELECT row_id, column_name, upper(v) AS u, length(v) AS n, v FROM v WHERE v <> ''
), ids AS (
  SELECT *,
         CASE WHEN n = 18 AND regexp_full_match(u, '[0-9]{{17}}[0-9X]')
              THEN substr('10X98765432', CAST(list_sum(list_transform(range(1, 18),
                   lambda i: CAST(substr(u, i, 1) AS INTEGER) * [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2][i])) % 11 AS INTEGER) + 1, 1)
         END AS expected,
         TRY_CAST(substr(u, 7, 4) || '-' || substr(u, 11, 2) || '-' || substr(u, 13, 2) AS DATE) AS born
  FROM c
), r AS (
  SELECT row_id, column_name,
         CASE WHEN n = 18 THEN 'idcard' WHEN n = 11 THEN 'phone' ELSE 'unknown' END AS kind,
         CASE WHEN n = 18 THEN CASE WHEN NOT regexp_full_match(u, '[0-9]{{17}}[0-9X]') THEN 'format'
                                    WHEN substr(u, 18, 1) <> expected THEN 'check_digit'
                                    WHEN born IS NULL THEN 'birth_date' END
              WHEN n = 11 THEN CASE WHEN NOT regexp_full_match(v, '1[0-9]{{10}}') THEN 'format'
                                    WHEN NOT regexp_full_match(v, '1[3-9][0-9]{{9}}') THEN 'prefix' END
              ELSE 'unrecognised' END AS reason,
         born, u
  FROM ids
)
SELECT row_id, column_name, kind, reason IS NULL AS valid, reason,
       CASE WHEN kind = 'idcard' AND reason IS NULL THEN born END AS birth_date,
       CASE WHEN kind = 'idcard' AND reason IS NULL THEN CASE WHEN CAST(substr(u, 17, 1) AS INTEGER) % 2 = 1 THEN '男' ELSE '女' END END AS sex
FROM r
"""

_NUM = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"

VALIDATE_TABLE_SQL = f"""
WITH s AS (
  SELECT row_id, name, email, phone, credit_limit, id_number,
         {_strip('name')} AS n, {_strip('email')} AS e, {_strip('phone')} AS p,
         {_strip('credit_limit')} AS cl, {_strip('id_number')} AS idn
  FROM contact_sheet
), x AS (
  SELECT *, CASE WHEN regexp_full_match(cl, '{_NUM}') THEN TRY_CAST(cl AS DOUBLE) END AS num FROM s
), f AS (
  SELECT row_id, 1 AS rule_no, 'name' AS column_name, name AS value, 'not_empty' AS rule_type,
         CASE WHEN n = '' THEN 'empty' END AS reason FROM x
  UNION ALL
  SELECT row_id, 2, 'email', email, 'email',
         CASE WHEN e <> '' AND NOT regexp_full_match(e, '[a-zA-Z0-9._%+\\-]+@[a-zA-Z0-9.\\-]+\\.[a-zA-Z]{{2,}}') THEN 'invalid' END FROM x
  UNION ALL
  SELECT row_id, 3, 'phone', phone, 'phone',
         CASE WHEN p <> '' AND NOT regexp_full_match(p, '1[3-9][0-9]{{9}}') THEN 'invalid' END FROM x
  UNION ALL
  SELECT row_id, 4, 'credit_limit', credit_limit, 'range',
         CASE WHEN num IS NULL THEN 'not_a_number' WHEN num < 0 THEN 'too_low' WHEN num > 500000 THEN 'too_high' END FROM x
  UNION ALL
  SELECT row_id, 5, 'id_number', id_number, 'regex',
         CASE WHEN idn <> '' AND NOT regexp_matches(idn, '^\\p{{Nd}}{{6}}(19|20)\\p{{Nd}}{{2}}') THEN 'no_match' END FROM x
)
SELECT row_id, CAST(rule_no AS INTEGER) AS rule_no, column_name, value, rule_type, reason FROM f WHERE reason IS NOT NULL
"""
