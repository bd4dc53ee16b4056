"""Dated pay, usable hours and the error of imputed prices, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fixture_tables import TIMESHEET_SCHEMA, register_row, timesheet_rows, write_inputs
from profitscope.operators.clean import clean_timesheet
from profitscope.operators.costing import dated_labor_cost
from profitscope.operators.price_error import held_out_prices
from profitscope.plans import jobs
from profitscope.plans.context import Analysis


def test_each_row_is_paid_by_the_rate_valid_when_it_was_loaded(spark):
    day = dt.date
    card = [("x", 2080.0, None, day(2024, 6, 30)), ("x", 4160.0, day(2024, 9, 1), None), ("y", 6240.0, None, day(2024, 7, 31)), ("y", 8320.0, day(2024, 10, 1), None)]
    rows = [("GS1", "x", (2024, 6, 30, 23), "1"), ("GS1", "x", (2024, 7, 1, 0), "10"), ("GS1", "y", (2024, 7, 1, 0), "100"),
            ("GS2", "x", (2024, 8, 5, 0), "1"), ("GS2", None, (2024, 9, 1, 0), "1"), ("GS2", "?", (2024, 10, 1, 0), "1"), (None, "x", (2024, 9, 1, 0), "1")]
    raw = [("s", n, dt.datetime(*at, tzinfo=dt.timezone.utc), None, code, None, dept, None, hours) for n, (code, dept, at, hours) in enumerate(rows)]
    ts = clean_timesheet(spark.createDataFrame(raw, TIMESHEET_SCHEMA))
    card = spark.createDataFrame(card, "department string, salary double, valid_from date, valid_to date")
    salaries = spark.createDataFrame([("x", 2080.0), ("y", 10400.0)], "department string, salary double")
    got = sorted(tuple(r) for r in dated_labor_cost(ts, card, salaries).collect())
    # Rates an hour: x 1, then none, then 2; y 3, then none, then 4. On 5 August nobody has one: (1 + 5) / 2.
    assert got == [("GS1", 111.0, 1 + 10 * 3.0 + 100 * 3.0, 10.0), ("GS2", 3.0, 3.0 + 2.0 + 3.0, 3.0)]


@pytest.fixture(scope="module")
def folder(spark, scratch) -> str:
    """Registers made up for the test: prices follow the hours, and some projects share a code."""
    rng = random.Random(5)
    hours = {f"GS24{n:03d}": rng.randrange(10, 900) for n in range(40)}
    lines = [("7/1", code, "测绘组", "t", str(h)) for code, h in hours.items()]
    lines += [("7/1", None, None, None, x) for x in (None, " ", "　", "n/a", "1,5", "１２", "NaN", "-1", "168.5", "1e999", "168", "0", " 3.5 ")]
    gs = [register_row(n + 1, code, str(1000 * h), "5") for n, (code, h) in enumerate(hours.items())]
    gs += [register_row(90 + n, code, str(1000 * hours[code]), "7") for n, code in enumerate(list(hours)[:5])] + [register_row(99, "GS1", "0", "1")]
    return write_inputs(spark, f"{scratch}/priced", timesheet_rows(lines), gs, [register_row(1, "ISS1", "700", "600")])


def test_unusable_hours_are_set_apart(spark, folder, scratch):
    got = [r.asDict() for r in jobs.timesheet_quality_gate(spark, folder, f"{scratch}/gate").collect()]
    booked = [int(r["hours"]) for r in spark.read.parquet(f"{folder}/timesheet.parquet").where("project is not null").collect()]
    hours, too_many = sum(h for h in booked if h <= 168), sum(h > 168 for h in booked)
    assert got == [{"source": "timesheets/2024/W29/team.xlsx", "num_rows": 53, "accepted": 43 - too_many, "missing": 3, "unreadable": 4, "impossible": 3 + too_many, "accepted_hours": hours + 171.5}]
    aside = {r["hours"]: r["outcome"] for r in spark.read.parquet(f"{scratch}/gate/quarantined").where("project is null").collect()}
    assert aside == {None: "missing", " ": "missing", "　": "missing", "n/a": "unreadable", "1,5": "unreadable", "１２": "unreadable", "NaN": "unreadable", "-1": "impossible", "168.5": "impossible", "1e999": "impossible"}
    assert "project_code" in spark.read.parquet(f"{scratch}/gate/accepted").columns


def test_held_out_prices(spark, folder, scratch):
    errors = {r["project_type"]: r for r in jobs.price_imputation_error(spark, folder, f"{scratch}/held-out").collect()}
    rows = spark.read.parquet(f"{scratch}/held-out").collect()
    assert len(rows) == 46 and {r["fold"] for r in rows} == set(range(5))
    folds: dict[str, set] = {}
    for r in rows:
        folds.setdefault(r["project_code"], set()).add(r["fold"])
        others = [o["actual_price"] for o in rows if o["fold"] != r["fold"]]
        assert min(others) <= r["predicted_price"] <= max(others)
    assert all(len(found) == 1 for found in folds.values())
    prices = sorted(r["actual_price"] for r in rows)
    median = (prices[22] + prices[23]) / 2
    gs = [r for r in rows if r["project_type"] == "GS"]
    assert errors["GS"]["num_projects"] == 45 and errors["ISS"]["median_error"] == median - 700
    assert errors["GS"]["median_error"] == pytest.approx(sum(abs(median - r["actual_price"]) for r in gs) / 45)
    assert errors["GS"]["forest_error"] == pytest.approx(sum(abs(r["predicted_price"] - r["actual_price"]) for r in gs) / 45)
    assert errors["GS"]["forest_error"] < errors["GS"]["median_error"] / 2
    few = Analysis.from_folder(spark, folder).completeness.where("row_index < 9")
    assert held_out_prices(few).count() == 0
