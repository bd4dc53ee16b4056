"""A stored summary that takes in uploads equals one made anew from the latest uploads."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fixture_tables import TIMESHEET_SCHEMA, register_row, write_inputs
from helpers import assert_same_rows, spark_dicts
from profitscope.operators import clean, costing, summary
from profitscope.plans import jobs, summary_store
from profitscope.plans.context import Analysis


def upload(source: str, day: int, *lines: tuple) -> list[tuple]:
    """Timesheet rows made up for the test: (project, department, task, hours) lines of one workbook."""
    loaded = dt.datetime(2024, 6, day, 9)
    return [(source, n + 1, loaded, "6/3-6/9", p, None, d, t, h) for n, (p, d, t, h) in enumerate(lines)]


A, B, C = "GS2401-A 桥", "GS2402-B", "ISS2403-C"
UPLOADS = [
    upload("one", 1, (A, "测绘组", "t", "10"), (A, None, None, "1.1"), (B, "选材组", "t", "0.1"), ("leave", "测绘组", "t", "8")),
    upload("two", 2, (A, "测绘组", "t", "3"), (C, "X部", "t", "-2")),
    upload("one", 12, (A, "测绘组", "t", "10"), (A, None, None, "1.1"), ("leave", "测绘组", "t", "9")),  # withdraws B
    upload("three", 13, (C, "模型组", "t", "n/a"), (C, "模型组", "t", "n/a")),
    upload("two", 14, ("leave", None, "t", "8")),  # withdraws A and C
    upload("two", 15, (A, "测绘组", "t", "4")),
]
GS = [register_row(1, "GS2401-A", "1000000", "600000"), register_row(2, "GS2402-B", "0", "5"), register_row(3, None, "7", "7"), register_row(4, "GS2401-A", "50", "TBD")]
ISS = [register_row(1, "ISS2403-C", "80000", "0"), register_row(2, "ISS2404-D", "90000", "100")]


@pytest.fixture(scope="module")
def analysis(spark, scratch) -> Analysis:
    rows = [row for some in UPLOADS for row in some]
    return Analysis.from_folder(spark, write_inputs(spark, f"{scratch}/uploads", [*rows, rows[0]], GS, ISS), strategy="median")


def full_rerun(a: Analysis) -> list[dict]:
    current = clean.clean_timesheet(clean.current_loads(a.inputs.timesheet))
    effort = costing.project_effort_and_labor(costing.code_department_effort(current, a.inputs.salaries))
    return spark_dicts(summary.financial_summary(a.projects, effort, a.params, "median"))


def test_uploads_are_shuffled_once_before_they_are_summed(analysis, capsys):
    summary_store._bookings(analysis.inputs.timesheet).explain()
    assert capsys.readouterr().out.count("Exchange") <= 2


def test_only_what_is_summed_is_shuffled(analysis, capsys):
    summary_store._bookings(analysis.inputs.timesheet).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not re.search(r"\b(date_text|project|stage|task)#", " ".join(shuffled))


@pytest.mark.parametrize("steps", [[slice(0, 6)], [slice(0, 2), slice(2, 6)], [slice(n, n + 1) for n in range(6)], [slice(0, 4), slice(0, 4), slice(3, 6), slice(0, 2)]])
def test_equals_a_full_rerun_in_any_steps(spark, scratch, analysis, steps):
    store = f"{scratch}/store-{len(steps)}-{steps[-1].start}"
    summary_store.create_store(analysis.projects, store)
    for step in steps:
        rows = [row for some in UPLOADS[step] for row in some]
        summary_store.take_in(spark, store, spark.createDataFrame(rows, TIMESHEET_SCHEMA), analysis.inputs.salaries)
    assert_same_rows(spark_dicts(summary_store.read_summary(spark, store)), full_rerun(analysis))
    # Only projects with changed lines were written again.
    batches = {r["b"]: set(r["codes"]) for r in spark.read.parquet(f"{store}/summary").groupBy(F.col("_batch").alias("b")).agg(F.collect_set("project_code").alias("codes")).collect()}
    if len(steps) == 6:
        assert batches == {0: {"GS2401-A", "GS2402-B", "ISS2403-C", "ISS2404-D"}, 1: {"GS2401-A", "GS2402-B"}, 2: {"GS2401-A", "ISS2403-C"}, 3: {"GS2402-B"}, 4: {"ISS2403-C"}, 5: {"GS2401-A", "ISS2403-C"}, 6: {"GS2401-A"}}


def test_uploads_that_touch_no_registered_project_are_kept(spark, scratch, analysis):
    store, columns = f"{scratch}/store-unregistered", ["source", "project_code", "num_rows"]
    summary_store.create_store(analysis.projects, store)
    for n in range(2):
        rows = spark.createDataFrame(upload(f"w{n}", 1, ("GS9", "X部", "t", "1")), TIMESHEET_SCHEMA)
        summary_store.take_in(spark, store, rows, analysis.inputs.salaries)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{store}/bookings").select(*columns).collect()) == [("w0", "GS9", 1), ("w1", "GS9", 1)]


def test_interrupted_update_is_completed_by_taking_in_again(spark, scratch, analysis):
    store = f"{scratch}/store-interrupted"
    summary_store.create_store(analysis.projects, store)
    first, later = ([row for some in UPLOADS[part] for row in some] for part in (slice(0, 2), slice(2, 6)))
    summary_store.take_in(spark, store, spark.createDataFrame(first, TIMESHEET_SCHEMA), analysis.inputs.salaries)
    later = spark.createDataFrame(later, TIMESHEET_SCHEMA)
    with pytest.raises(Exception, match="no_such_column"):
        summary_store.take_in(spark, store, later, analysis.inputs.salaries.select(F.col("department"), F.expr("no_such_column")))
    summary_store.take_in(spark, store, later, analysis.inputs.salaries)
    assert_same_rows(spark_dicts(summary_store.read_summary(spark, store)), full_rerun(analysis))


def test_job_splits_the_uploads_by_date(spark, analysis):
    got = jobs.financial_summary_update(spark, analysis.inputs.folder)
    assert_same_rows(spark_dicts(got), full_rerun(analysis))
