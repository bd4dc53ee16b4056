"""Cost alerts on a stream against a replay of all loads in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fixture_tables import SALARIES, TIMESHEET_SCHEMA
from profitscope.streaming import cost_monitor

RATES = {"测绘组": 50.0, "选材组": 30.0, "模型组": 40.0}
PROJECTS = [("GS", 1, "GS1-A", 10000.0, 2000.0), ("GS", 2, "GS1-A", 4000.0, 3300.0), ("ISS", 1, "GS2-B", 1000.0, 1200.0), ("ISS", 2, "GS3-C", 900.0, 0.0), ("ISS", 3, "GS4-D", 900.0, 1.0)]


def arrivals() -> list[tuple]:
    """Timesheet rows made up for the test, in the order of their loads; some hours are taken back."""
    rng = random.Random(3)
    rows = []
    for n in range(120):
        loaded = dt.datetime(2024, 7, 1 + n // 8, 9)
        hours = rng.choice(["30", "8", "-40", "x", "4.5"])
        rows.append(("w.xlsx", n, loaded, None, rng.choice(["GS1-A 桥", "GS2-B", "GS3-C", "leave", "GS1-AB"]), None, rng.choice([*RATES, None, "X部"]), None, hours))
    return rows


def replay(rows: list[tuple]) -> set[tuple]:
    found = set()
    for kind, index, code, price, cost in PROJECTS:
        own = [row for row in rows if row[4].split()[0] == code]
        for alert, limit in cost_monitor.LIMITS.items():
            for at in sorted({row[2] for row in own}) if price > 0 and cost > 0 else []:
                labor = sum(float(row[8]) * RATES.get(row[6], 40.0) for row in own if row[2] <= at and row[8] != "x")
                if (price - cost - labor) / price * 100 < limit:
                    found.add((kind, index, alert, at, round(labor, 6), (price - cost) / price * 100 < limit))
                    break
    return found


@pytest.mark.parametrize("cuts", [[120], [3, 50, 51, 77, 120], list(range(5, 121, 5))])
def test_alerts_equal_a_replay_however_the_rows_arrive(spark, scratch, cuts):
    """Cuts fall within loads too."""
    rows, base = arrivals(), f"{scratch}/monitor-{len(cuts)}"
    projects = spark.createDataFrame([(t, "r", i, c, p, k) for t, i, c, p, k in PROJECTS], "project_type string, source string, row_index long, project_code string, contract_price double, purchase_cost double")
    salaries = spark.createDataFrame(SALARIES, "department string, salary double")
    for start, end in zip([0, *cuts], cuts):
        spark.createDataFrame(rows[start:end], TIMESHEET_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        if len(cuts) > 5 and end % 20:
            continue  # several files wait for one start of the stream
        stream = spark.readStream.schema(TIMESHEET_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
        query = cost_monitor.start_cost_monitor(stream, projects, salaries, f"{base}/alerts", f"{base}/checkpoint")
        query.awaitTermination()
    alerts = cost_monitor.read_cost_alerts(spark, f"{base}/alerts").collect()
    got = {(r["project_type"], r["row_index"], r["alert"], r["raised_at"], round(r["labor_cost"], 6), r["from_start"]) for r in alerts}
    assert got == replay(rows) and len(alerts) == len(got) >= 4


def test_running_costs_need_no_python_call_for_each_project(spark, capsys):
    rows = spark.createDataFrame(arrivals(), TIMESHEET_SCHEMA)
    salaries = spark.createDataFrame(SALARIES, "department string, salary double")
    cost_monitor.running_costs(rows, spark.createDataFrame([], cost_monitor.STATE), salaries).explain()
    assert "Pandas" not in capsys.readouterr().out
