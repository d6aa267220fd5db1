"""Every job that states its result in SQL must match DuckDB running that SQL.

Pairs are found by convention: a job function ``name`` in a plans module with
a ``NAME_SQL`` constant beside it. Runs on the smallest scale and on the
``odd`` tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import carrel.plans
from helpers import assert_same_rows, data_dir, duckdb_rows


def _pairs():
    found = []
    for info in pkgutil.iter_modules(carrel.plans.__path__):
        module = importlib.import_module(f"carrel.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                found.append((name, fn, sql))
    return sorted(found, key=lambda p: p[0])


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, scale, name, fn, sql):
    root = data_dir(scale)
    columns, rows = duckdb_rows(root, sql)
    assert_same_rows(fn(spark, root), columns, rows, f"{name}@{scale}")
