"""Each query that has an SQL statement of its result must agree with it, on regular and odd data."""

import importlib

import pytest

from tablelearn.plans import expected_sql, sql_names
from tests.compare import same_rows

PLAN_MODULES = ["tablelearn.plans.houses", "tablelearn.plans.cells", "tablelearn.plans.scores",
                "tablelearn.plans.players", "tablelearn.plans.glyphs", "tablelearn.plans.faces"]


def find_query(name):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    same_rows(find_query(name)(spark, data_dir), data_dir, expected_sql(name))
