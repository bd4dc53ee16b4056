"""Mistyped project codes against a comparison of all pairs."""

from __future__ import annotations

import random

from fixture_tables import TIMESHEET_SCHEMA, timesheet_rows
from profitscope.operators.clean import clean_timesheet
from profitscope.operators.code_matching import _pairs, mistyped_codes, nearest_codes


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def slip(rng: random.Random, code: str) -> str:
    at, kind = rng.randrange(len(code) + 1), rng.randrange(3)
    return code[:at] + ("" if kind == 0 else rng.choice("GS012-改𠮷")) + code[at + (kind != 1) :]


def test_nearest_codes_equal_all_pairs(spark):
    rng = random.Random(1)
    held = {f"GS24{rng.randrange(3000):05d}-SZ0{rng.randrange(4)}" for _ in range(150)}
    held |= {"GS24" + "改造项目" * n + str(n) for n in range(8, 14)} | {"G", "", " GS1", "A" * 300}
    asked = {slip(rng, slip(rng, slip(rng, code))) for code in held for _ in range(3)}
    asked |= {slip(rng, code) for code in held} | {code[2:] for code in held} | {"X" * 2000}
    asked -= held
    wanted = {}
    for code in asked:
        near = {}
        for other in held:
            if abs(len(code) - len(other)) <= 2:
                near.setdefault(edits(code, other), []).append(other)
        least = min((d for d in near if d <= 2), default=None)
        found = near.get(least, [])
        wanted[code] = (least, len(found), found[0] if len(found) == 1 else None)
    assert {d for d, _, _ in wanted.values()} == {None, 1, 2}
    codes, registered = (spark.createDataFrame([(c,) for c in some], "project_code string") for some in (sorted(asked), [*held, *held, None]))
    got = nearest_codes(codes, registered).collect()
    assert len(got) == len(asked) and {r["project_code"]: tuple(r)[1:] for r in got} == wanted


def test_keys_of_codes_are_never_broadcast(spark, capsys):
    """One code has over a hundred keys, so they outgrow the driver long before the codes do."""
    codes = spark.range(50).selectExpr("concat('GS24', id) AS code")
    _pairs(codes, codes.withColumnRenamed("code", "candidate"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_and_hours_of_unregistered_codes(spark):
    lines = [
        ("7/1-7/7", "GS24001-BJ1 a", "测绘组", "t", "10"),
        ("7/1-7/7", "GS24001-BJ", "测绘组", "t", "2"),  # a slip made up for the test
        ("7/1-7/7", "GS24001-BJ", None, "t", "n/a"),
        ("7/1-7/7", "ISS99", None, "t", "3"),
        ("7/1-7/7", "leave", None, "t", "8"),
    ]
    ts = clean_timesheet(spark.createDataFrame(timesheet_rows(lines), TIMESHEET_SCHEMA))
    gs = spark.createDataFrame([("GS24001-BJ1",), (None,)], "project_code string")
    iss = spark.createDataFrame([("GS24001-BJ1",), ("GS24002-BJ1",)], "project_code string")
    got = sorted(tuple(r) for r in mistyped_codes(ts, gs, iss).collect())
    assert got == [("GS24001-BJ", 2, 2.0, 1, 1, "GS24001-BJ1"), ("ISS99", 1, 3.0, None, 0, None)]
    assert mistyped_codes(ts.limit(0), gs, iss).count() == 0
