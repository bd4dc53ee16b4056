"""Writing result tables as files."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("parquet", "json", "csv")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` under ``path`` as Parquet, JSON lines or CSV with a header (UTF-8).

    Nested columns are kept as they are in Parquet and JSON; CSV needs flat columns.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.option("encoding", "UTF-8").json(path)
    else:
        writer.option("header", True).option("encoding", "UTF-8").csv(path)
