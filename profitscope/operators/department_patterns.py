"""When departments' workloads shifted, and which departments work together.

Both start from aggregates that Spark makes of the timesheet: one value a week for each
department, and one row for each pair of departments. What follows works on those alone.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions.text import week_label
from profitscope.operators.charts import with_week_numbers

SHORTEST_STRETCH = 4
#: What a cut must save, as a share of the squared differences from the whole series' mean.
CUT_PRICE = Fraction(1, 10)


def weekly_hours(ts: DataFrame, year: int) -> DataFrame:
    """(department, week, hours): one value for every department and every week from the first to the last of all.

    ``week`` is the Monday on or before the date that a row's week label gives in ``year``. Rows without such a
    date or without a department are left out.
    """
    labelled = ts.where("department is not null").withColumn("week_label", week_label(F.col("date_text"))).where("week_label is not null")
    summed = with_week_numbers(labelled.groupBy("department", "week_label").agg(F.sum("hours").alias("hours")))
    date = F.try_to_date(F.concat_ws("-", F.lit(year), "week_month", "week_day"), "yyyy-M-d")
    booked = summed.withColumn("week", F.date_trunc("week", date).cast("date")).where("week is not null")
    booked = booked.groupBy("department", "week").agg(F.sum("hours").alias("hours"))
    span = booked.agg(F.min("week").alias("first"), F.max("week").alias("last"))
    weeks = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    every = booked.select("department").distinct().crossJoin(weeks)  # departments x the weeks of a year
    return every.join(booked, ["department", "week"], "left").fillna({"hours": 0.0})


def stretches(values: list[float]) -> list[int]:
    """Where the stretches of a series begin whose squared differences from their means, plus the price of cuts, are least.

    Ties go to fewer cuts, then to earlier ones. Sums are exact, so that ties are found.
    """
    exact = [Fraction(v) for v in values]
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in exact:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    n = len(values)
    price = CUT_PRICE * spread(0, n)
    # best[i]: (cost, number of cuts, cuts) of the values from i on
    best: dict[int, tuple] = {}
    for start in range(n - 1, -1, -1):
        options = [(spread(start, n), 0, ())] if n - start >= SHORTEST_STRETCH or start == 0 else []
        for cut in range(start + SHORTEST_STRETCH, n - SHORTEST_STRETCH + 1):
            cost, cuts, places = best[cut]
            options.append((spread(start, cut) + price + cost, cuts + 1, (cut, *places)))
        if options:
            best[start] = min(options)
    return [0, *best[0][2]]


def department_hour_breaks(ts: DataFrame, year: int) -> DataFrame:
    """The stretches of like weekly workload of each department, with mean hours and the change from the one before."""

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        hours = series["hours"].tolist()
        starts = stretches(hours)
        ends = [*starts[1:], len(hours)]
        means = [float(sum(map(Fraction, hours[a:b])) / (b - a)) for a, b in zip(starts, ends, strict=True)]
        found = pd.DataFrame({
            "department": series["department"].iloc[0],
            "first_week": series["week"].iloc[starts].tolist(),
            "last_week": series["week"].iloc[[end - 1 for end in ends]].tolist(),
            "mean_hours": means,
        })
        found["change"] = found["mean_hours"].diff().astype(object).where(lambda change: change.notna(), None)
        return found

    schema = "department string, first_week date, last_week date, mean_hours double, change double"
    return weekly_hours(ts, year).groupBy("department").applyInPandas(cut, schema)


def merged_groups(weights: dict[tuple[str, str], int]) -> dict[str, str]:
    """The group of each department, named by its first member.

    Starting from single departments, the two groups merge that share most projects beyond what their totals
    would make one expect, until no two share more than that. Ties go to the first names.
    """
    total = sum(weights.values())
    between: dict[str, dict[str, int]] = {}
    for (a, b), w in weights.items():
        between.setdefault(a, {})[b] = between.setdefault(b, {})[a] = w
    degree = {name: sum(others.values()) for name, others in between.items()}
    group = {name: name for name in between}
    while True:
        gains = [(degree[a] * degree[b] - 2 * total * w, a, b) for a, others in between.items() for b, w in others.items() if a < b]
        loss, keep, gone = min(gains, default=(0, "", ""))
        if loss >= 0:
            return group
        degree[keep] += degree.pop(gone)
        for other, w in between.pop(gone).items():
            del between[other][gone]
            if other != keep:
                between[keep][other] = between[other][keep] = between[keep].get(other, 0) + w
        group = {name: keep if its == gone else its for name, its in group.items()}


def department_groups(collaboration: DataFrame) -> DataFrame:
    """Groups of departments that work together more than chance suggests, from ``departments.department_collaboration``.

    The groups are found in one task, over one row for each pair of departments of the firm.
    """

    def grouped(pairs: pd.DataFrame) -> pd.DataFrame:
        weights = {(a, b): int(w) for a, b, w in zip(pairs["department_a"], pairs["department_b"], pairs["shared_projects"], strict=True)}
        group = merged_groups(weights)
        inside, total = dict.fromkeys(group, 0), dict.fromkeys(group, 0)
        for pair, w in weights.items():
            for name in pair:
                total[name] += w
                inside[name] += w if group[pair[0]] == group[pair[1]] else 0
        sizes = pd.Series(group).value_counts()
        rows = [(name, its, int(sizes[its]), inside[name], total[name]) for name, its in group.items()]
        return pd.DataFrame(rows, columns=["department", "group_name", "group_size", "shared_inside", "shared_total"])

    schema = "department string, group_name string, group_size long, shared_inside long, shared_total long"
    pairs = collaboration.select("department_a", "department_b", "shared_projects")
    return pairs.groupBy().applyInPandas(grouped, schema)
