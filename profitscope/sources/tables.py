"""Reading the analysis inputs from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "timesheet",
    "gs_register",
    "iss_register",
    "salaries",
    "row_colors",
    "color_status",
    "project_snapshots",
    "department_snapshots",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one analysis. Each is read lazily on first use."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def timesheet(self) -> DataFrame:
        return self.table("timesheet")

    @property
    def gs_register(self) -> DataFrame:
        return self.table("gs_register")

    @property
    def iss_register(self) -> DataFrame:
        return self.table("iss_register")

    @property
    def salaries(self) -> DataFrame:
        return self.table("salaries")

    @property
    def row_colors(self) -> DataFrame:
        return self.table("row_colors")

    @property
    def color_status(self) -> DataFrame:
        return self.table("color_status")

    @property
    def project_snapshots(self) -> DataFrame:
        return self.table("project_snapshots")

    @property
    def department_snapshots(self) -> DataFrame:
        return self.table("department_snapshots")


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Handle on the input tables stored in ``folder``."""
    return Inputs(spark, folder)
