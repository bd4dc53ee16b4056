"""Streaming jobs stopped and restarted mid-stream equal the batch results."""

from __future__ import annotations


from fixture_tables import TIMESHEET_SCHEMA, timesheet_rows
from profitscope.operators import charts
from profitscope.operators.clean import clean_timesheet
from profitscope.operators.costing import code_department_effort, project_effort_and_labor
from profitscope.streaming import timesheet_streams as streams

LINES = [
    ("7/1-7/7", "GS240001-BJ01 a", "测绘组", "t", "10"),
    ("7/1-7/7", "GS240001-BJ01 a", "测绘组", "t", "10"),  # a delivered-twice row, made up for the test
    ("7/8-7/14", "GS240001-BJ01 a", "选材组", None, "2"),
    ("7/8-7/14", "ISS24001-SH01 b", None, "t", "n/a"),
    ("7/15-7/21", "leave", "测绘组", "t", "8"),
    ("7/1-7/7", "ISS24001-SH01 b", "X部", "late", "3"),  # a late row about an old week
]
SALARIES = [("测绘组", 85000.0), ("选材组", 78000.0)]


def _run(spark, scratch, name, start):
    landing, checkpoint = f"{scratch}/{name}/landing", f"{scratch}/{name}/checkpoint"
    rows = timesheet_rows(LINES)
    for chunk in (rows[:3], rows[3:]):
        spark.createDataFrame(chunk, TIMESHEET_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(TIMESHEET_SCHEMA).parquet(landing)
        q = start(stream, checkpoint)
        q.awaitTermination()
        q.stop()


def test_ingest_survives_restart(spark, scratch):
    target = f"{scratch}/ingest-target"
    _run(spark, scratch, "ingest", lambda s, ck: streams.start_timesheet_ingest(s, target, ck))
    got = spark.read.parquet(target)
    want = clean_timesheet(spark.createDataFrame(timesheet_rows(LINES), TIMESHEET_SCHEMA))
    assert got.count() == len(LINES)
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_effort_upserts_match_batch(spark, scratch):
    target = f"{scratch}/effort-target"
    salaries = spark.createDataFrame(SALARIES, "department string, salary double")
    _run(spark, scratch, "effort", lambda s, ck: streams.start_project_effort(s, salaries, target, ck))
    got = {r["project_code"]: r for r in streams.read_keyed_table(spark, target, ["project_code"]).collect()}
    ts = clean_timesheet(spark.createDataFrame(timesheet_rows(LINES), TIMESHEET_SCHEMA))
    want = {r["project_code"]: r for r in project_effort_and_labor(code_department_effort(ts, salaries)).collect()}
    assert set(got) == set(want) == {"GS240001-BJ01", "ISS24001-SH01"}
    for code, w in want.items():
        g = got[code]
        assert (g["total_hours"], g["num_departments"], g["num_tasks"]) == (w["total_hours"], w["num_departments"], w["num_tasks"])
        assert abs(g["labor_cost"] - w["labor_cost"]) < 1e-9


def test_effort_extracts_each_code_once(spark, capsys):
    rows = spark.createDataFrame(timesheet_rows(LINES), TIMESHEET_SCHEMA)
    streams.project_effort_updates(rows, spark.createDataFrame(SALARIES, "department string, salary double")).explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 1


def test_stream_goes_on_after_its_batches_are_merged(spark, scratch):
    salaries = spark.createDataFrame(SALARIES, "department string, salary double")
    first, merged = f"{scratch}/unmerged", f"{scratch}/merged-target"
    targets = iter([first, merged])

    def start(stream, checkpoint):
        target = next(targets)
        if target == merged:
            streams.merge_batches(spark, first, merged, ["project_code"])
        return streams.start_project_effort(stream, salaries, target, checkpoint)

    _run(spark, scratch, "merged", start)
    found = streams.read_keyed_table(spark, merged, ["project_code"]).select("project_code", "total_hours", "num_tasks")
    assert sorted(map(tuple, found.collect())) == [("GS240001-BJ01", 22.0, 2), ("ISS24001-SH01", 3.0, 2)]


def test_weekly_activity_stream_matches_batch(spark, scratch):
    target = f"{scratch}/weekly-target"
    _run(spark, scratch, "weekly", lambda s, ck: streams.start_weekly_activity(s, target, ck))
    got = {r["week_label"]: (r["total_hours"], r["num_projects"])
           for r in streams.read_weekly_activity(spark, target).collect()}
    ts = clean_timesheet(spark.createDataFrame(timesheet_rows(LINES), TIMESHEET_SCHEMA))
    want = {r["week_label"]: (r["total_hours"], r["num_projects"]) for r in charts.weekly_activity(ts).collect()}
    assert got == want == {"7/1": (23.0, 2), "7/8": (2.0, 2), "7/15": (8.0, 0)}
