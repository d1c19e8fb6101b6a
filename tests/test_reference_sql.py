"""Each query with reference SQL gives the same rows as that SQL run by
DuckDB over the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import duckdb
import pytest

import aftershock.plans
import aftershock.streaming.jobs
from aftershock.plans.reference_sql import reference_sql
from aftershock.sources.extracts import EXTRACTS
from tests.compare import same_rows

SQL = reference_sql()


def runner(name: str):
    """The ``run_<name>`` job of the plan or streaming modules."""
    modules = [importlib.import_module(f"aftershock.plans.{m.name}")
               for m in pkgutil.iter_modules(aftershock.plans.__path__)]
    for module in [*modules, aftershock.streaming.jobs]:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def duck_rows(sql: str, source: str) -> list[tuple]:
    con = duckdb.connect()
    for table in (*EXTRACTS, "household_survey"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, name)


def check(spark, source, name):
    df = runner(name)(spark, source)
    actual = [tuple(r) for r in df.collect()]
    expected = duck_rows(SQL[name], source)
    problem = same_rows(actual, expected)
    assert problem is None, f"{name}: {problem}"
