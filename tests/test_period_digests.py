"""Digests of report dates against the figures of the whole history."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fixture_tables import PROJECT_SNAPSHOT_SCHEMA
from profitscope.operators import period_digests


def snapshot(day: dt.date, code: str, score: float) -> tuple:
    from decimal import Decimal

    zero = Decimal(0)
    return (day, code, None, "GS", "Success", *[zero] * 5, zero, zero, Decimal(f"{score:.2f}"), dt.datetime(2024, 9, 1))


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    """Snapshots made up for the test: 2,000 projects a date, of which 300 change every month."""
    rng = random.Random(1)
    days = [dt.date(2024, m, d) for m in (1, 2, 4) for d in (15, 28)]
    return [snapshot(day, f"GS{k}", rng.lognormvariate(4, 2)) for day in days for k in range(300 * day.month, 300 * day.month + 2000)]


def check(found: list, history: list[tuple]) -> None:
    months = sorted({row[0].replace(day=1) for row in history})
    assert [r["month"] for r in found] == months
    before: set[str] = set()
    for r in found:
        rows = [row for row in history if row[0].replace(day=1) == r["month"]]
        scores, codes = sorted(float(row[12]) for row in rows), {row[1] for row in rows}
        assert r["num_rows"] == len(rows)
        for name, q in period_digests.PERCENTILES.items():
            ranks = [n + 1 for n, score in enumerate(scores) if score == r[name]]
            assert min(abs(rank - q * len(rows)) for rank in ranks) <= 0.01 * len(rows) + 1
        allowed = 0.03 * len(codes | before) + 1
        assert abs(r["num_projects"] - len(codes)) <= allowed
        if before:
            assert abs(r["joined"] - len(codes - before)) <= allowed and abs(r["left_projects"] - len(before - codes)) <= allowed
        else:
            assert r["joined"] is None and r["left_projects"] is None
        before = codes


def test_monthly_report_keeps_its_bounds(spark, scratch, history):
    snap, target = spark.createDataFrame(history, PROJECT_SNAPSHOT_SCHEMA), f"{scratch}/digests"
    late = "report_date = date'2024-02-15'"
    period_digests.store_digests(snap.where(f"not ({late})"), target)
    files = {r["f"] for r in spark.read.parquet(target).selectExpr("_metadata.file_path f").collect()}
    period_digests.store_digests(snap.where(late), target)  # a date that comes late
    stored = period_digests.read_digests(spark, target)
    assert files < {r["f"] for r in stored.selectExpr("_metadata.file_path f").collect()}
    check(period_digests.monthly_digest_report(stored).orderBy("month").collect(), history)


def test_rerun_of_a_date_replaces_its_digest(spark, scratch, history):
    snap, target = spark.createDataFrame(history[:10], PROJECT_SNAPSHOT_SCHEMA), f"{scratch}/rerun-digests"
    for rows in (snap, snap.limit(4)):
        period_digests.store_digests(rows, target)
    assert [r["num_rows"] for r in period_digests.read_digests(spark, target).collect()] == [4]
