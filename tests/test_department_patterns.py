"""Workload breaks against exhaustive search; department groups of small graphs."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest

from fixture_tables import TIMESHEET_SCHEMA, timesheet_rows
from profitscope.operators import department_patterns as patterns
from profitscope.operators.clean import clean_timesheet
from profitscope.operators.departments import department_collaboration, department_projects


def exhaustive(values: list[float]) -> list[int]:
    exact, n = [Fraction(v) for v in values], len(values)

    def spread(part: list[Fraction]) -> Fraction:
        return sum((v - sum(part) / len(part)) ** 2 for v in part)

    options = []
    for cuts in range(n // 4 or 1):
        for places in combinations(range(4, n - 3), cuts):
            bounds = [0, *places, n]
            parts = [exact[a:b] for a, b in zip(bounds, bounds[1:])]
            if cuts == 0 or min(map(len, parts)) >= 4:
                options.append((sum(map(spread, parts)) + cuts * spread(exact) / 10, cuts, places))
    return [0, *min(options)[2]]


@pytest.mark.parametrize("seed", range(30))
def test_stretches_equal_exhaustive_search(seed):
    rng = random.Random(seed)
    level = [rng.choice([0, 10, 10.1, 40]) for _ in range(4)]
    values = [float(level[n // 5] + rng.choice([0, 0, 0.5, 3])) for n in range(rng.randrange(1, 19))]
    assert patterns.stretches(values) == exhaustive(values)


def test_even_series_stay_whole():
    assert patterns.stretches([5.0] * 20) == [0] and patterns.stretches([0.0, 100.0] * 3) == [0]


def test_weeks_without_hours_count(spark):
    lines = [(f"{m}/{d}-x", "GS1", "测绘组", None, "40") for m, d in [(1, 1), (1, 8), (1, 15), (1, 22)]]
    lines += [("3/1", None, "测绘组", None, "4"), ("2/30", None, "测绘组", None, "9"), ("1/1", None, None, None, "9"), ("2024/3/1", None, "X部", None, "9"), ("1/3", None, "X部", None, "1")]
    ts = clean_timesheet(spark.createDataFrame(timesheet_rows(lines), TIMESHEET_SCHEMA))
    got = sorted(tuple(r) for r in patterns.department_hour_breaks(ts, 2024).collect())
    first, cut, last = dt.date(2024, 1, 1), dt.date(2024, 1, 29), dt.date(2024, 2, 26)
    assert [row for row in got if row[0] == "测绘组"] == [("测绘组", first, cut - dt.timedelta(7), 40.0, None), ("测绘组", cut, last, 0.8, -39.2)]
    assert [row[:3] for row in got if row[0] == "X部"] == [("X部", first, cut - dt.timedelta(7)), ("X部", cut, last)]
    assert patterns.department_hour_breaks(ts.limit(0), 2024).count() == 0


def test_groups_of_a_small_firm(spark):
    """Two teams of three that share many projects each, and one project between them."""
    shared = [("a", "b"), ("b", "c"), ("a", "c"), ("x", "y"), ("y", "z"), ("x", "z")] * 3 + [("c", "x")]
    lines = [("7/1", f"GS{n}", name, None, "1") for n, pair in enumerate(shared) for name in pair] + [("7/1", "GS99", "alone", None, "1")]
    ts = clean_timesheet(spark.createDataFrame(timesheet_rows(lines), TIMESHEET_SCHEMA))
    got = sorted(tuple(r) for r in patterns.department_groups(department_collaboration(ts)).collect())
    assert got == [("a", "a", 3, 6, 6), ("b", "a", 3, 6, 6), ("c", "a", 3, 6, 7), ("x", "x", 3, 6, 7), ("y", "x", 3, 6, 6), ("z", "x", 3, 6, 6)]
    assert patterns.department_groups(department_collaboration(ts.limit(0))).count() == 0


def test_ties_merge_the_first_names():
    square = {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1, ("a", "d"): 1}
    assert patterns.merged_groups(square) == {"a": "a", "b": "a", "c": "c", "d": "c"}


def test_department_report_shares(spark):
    effort = spark.createDataFrame(
        [("P", "x", 30.0, 3, 300.0), ("P", "y", 10.0, 1, 100.0), ("P", None, 10.0, 1, 9.0), (None, "x", 5.0, 1, 5.0), ("Q", "x", -2.0, 1, -2.0), ("R", "x", 1.0, 1, 1.0)],
        "project_code string, department string, total_hours double, num_tasks long, labor_cost double")
    fs = spark.createDataFrame(
        [("ISS", "a", 1, "P", "second", "Unknown", 50.0, 7.0), ("GS", "b", 2, "P", "first", "Success", 50.0, 1000.0), ("GS", "b", 3, "Q", None, "Fail", -2.0, 5.0)],
        "project_type string, source string, row_index long, project_code string, project_name string, status string, total_hours double, profit double")
    got = sorted(tuple(r) for r in department_projects(effort, fs).collect())
    assert got == [
        ("x", "P", "first", "GS", "Success", 30.0, 300.0, 0.6, 1000.0, 600.0),
        ("x", "Q", None, "GS", "Fail", -2.0, -2.0, 0.0, 5.0, 0.0),
        ("y", "P", "first", "GS", "Success", 10.0, 100.0, 0.2, 1000.0, 200.0),
    ]
    assert [r["department"] for r in department_projects(effort, fs, "y").collect()] == ["y"]
