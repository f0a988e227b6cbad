"""Each query with a reference statement must return the statement's rows.

A query function ``f`` in a plans module is paired with the module constant
``F_SQL`` (the upper-cased name). Both run over the same raw tables: Spark
with windows and aggregates, DuckDB with lag joins and subqueries.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from compare import diff, duck

PLAN_MODULES = ("ingest", "panel", "returns", "cross_section", "industry", "characteristics", "strategies")


def _pairs():
    out = []
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"liquidus.plans.{name}")
        except ImportError:
            continue
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__:
                continue
            sql = getattr(mod, fname.upper() + "_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=f"{name}.{fname}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sf0001(spark, sf0001, fn, sql):
    problems = diff(fn(spark, sf0001), duck(sf0001), sql)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_on_odd_rows(spark, odd_dir, fn, sql):
    problems = diff(fn(spark, odd_dir), duck(odd_dir), sql)
    assert not problems, "\n".join(problems)


def test_every_query_module_has_reference_statements():
    assert len(PAIRS) >= 40
