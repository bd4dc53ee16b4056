"""Report tables written as Parquet, JSON lines and CSV read back unchanged."""

from __future__ import annotations

import pytest

from profitscope.sources.sinks import write_table

ROWS = [("测绘组", 18.0, 3), ("选材组", 20.0, 1), ("内审部", 4.0, 0)]
SCHEMA = "department string, total_hours double, num_projects bigint"


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/sink-{fmt}"
    write_table(df, path, fmt)
    reader = spark.read.schema(SCHEMA)
    back = {"parquet": reader.parquet, "json": reader.json,
            "csv": lambda p: reader.option("header", True).csv(p)}[fmt](path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_unknown_format_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/sink-x", "xlsx")
