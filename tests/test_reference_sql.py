"""Each job against DuckDB SQL that states what it returns, on the odd and sf0.01 tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, spark_dicts, sql_dicts
from profitscope.operators import charts, clean, costing, departments, impute, period, portfolio, summary
from profitscope.plans import jobs

# Every reference SQL constant is named for the job whose result it states.
CASES = {}
for module in (clean, costing, summary, impute, portfolio, departments, charts, period):
    for constant in dir(module):
        if constant.endswith("_SQL") and not constant.startswith("_"):
            name = constant[: -len("_SQL")].lower()
            CASES[name] = (getattr(jobs, name), getattr(module, constant))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    from conftest import data_dir

    path = data_dir() / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return str(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    if name == "clean_timesheet":
        got = got.drop("loaded_at")
        sql = f"SELECT * EXCLUDE (loaded_at) FROM ({sql})"
    if name == "read_snapshots":
        got = got.drop("created_at")
        sql = f"SELECT * EXCLUDE (created_at) FROM ({sql})"
    con = duck(folder)
    assert_same_rows(spark_dicts(got), sql_dicts(con, sql), rel=1e-9)
