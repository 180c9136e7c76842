"""Every query that has a SQL statement of its result matches it on the small and odd tables.

A query ``name`` in a plan module is paired with the module constant
``NAME_SQL``; both are run with default parameters.
"""

import importlib
import pkgutil

import pytest

import partsflow.plans
from tests.oracle import assert_same


def _pairs():
    found = []
    for info in pkgutil.iter_modules(partsflow.plans.__path__):
        module = importlib.import_module(f"partsflow.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL"):
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, name), id=fn.__name__))
    return found


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_query_matches_sql(spark, request, scale, fn, sql):
    root = request.getfixturevalue(scale)
    assert_same(fn(spark, root), root, sql)
