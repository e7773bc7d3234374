"""Every job that has a reference SQL statement beside it must return the same rows.

Pairs are found by name: a job ``foo`` in a plans or streaming module is compared with ``FOO_SQL`` in
the same module, on the sf0.01 tables and on the small table set with nulls, repeated rows
and repeated keys.
"""

import importlib
import inspect
import pkgutil

import pytest

import mercata.plans
import mercata.streaming
from tests.oracle import compare, duck_connection


def _pairs():
    out = []
    found = [f"{pkg.__name__}.{info.name}" for pkg in (mercata.plans, mercata.streaming)
             for info in pkgutil.iter_modules(pkg.__path__)]
    for module_name in found:
        mod = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if isinstance(sql, str):
                    out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sql(spark, sf001, duck_sf001, fn, sql):
    compare(fn(spark, sf001), sql, duck_sf001)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    compare(fn(spark, odd_dir), sql, duck_odd)
