"""Each job equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from .reference import duckdb_rows, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_violations_match_reference_sql(spark, data_dir, folder):
    from tablekit.plans import contacts

    tables_dir = os.path.join(data_dir, folder)
    got = normalise([tuple(r)[:6] for r in contacts.validate_table(spark, tables_dir).collect()])
    want = normalise(duckdb_rows(tables_dir, contacts.VALIDATE_TABLE_SQL))
    assert got == want
