"""Small hand-made input tables written as Parquet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# A rate card invented for the tests: 50, 30 and 40 CNY an hour, 40 on average.
SALARIES = [("测绘组", 104000.0), ("选材组", 62400.0), ("模型组", 83200.0)]

# Fill colours invented for the tests.
ROW_COLORS = [(1, "Green", 1), (2, "White", 2), (3, "White", 3), (4, "Dark Green", 4), (6, "Yellow", 5)]

COLOR_STATUS = [("Green", "Success"), ("Dark Green", "Negotiation"), ("White", "In Progress"), ("Yellow", "Fail")]


TIMESHEET_SCHEMA = (
    "source string, row_index bigint, loaded_at timestamp, date_text string, project string, "
    "stage string, department string, task string, hours string"
)
REGISTER_SCHEMA = (
    "source string, row_index bigint, project_code string, project_name string, "
    "contract_price string, purchase_cost string, signed_on string, remarks string"
)
PROJECT_SNAPSHOT_SCHEMA = (
    "report_date date, project_code string, project_name string, project_type string, status string, "
    "contract_price decimal(15,2), purchase_cost decimal(15,2), labor_cost decimal(15,2), "
    "total_cost decimal(15,2), profit decimal(15,2), profit_margin decimal(5,2), "
    "total_hours decimal(10,2), efficiency_score decimal(10,2), created_at timestamp"
)
DEPARTMENT_SNAPSHOT_SCHEMA = (
    "report_date date, department_name string, total_hours decimal(10,2), avg_hourly_rate decimal(10,2), "
    "total_labor_cost decimal(15,2), num_projects int, num_tasks int, created_at timestamp"
)

LOADED = dt.datetime(2024, 7, 22, 9, 0, 0)


def timesheet_rows(lines: list[tuple]) -> list[tuple]:
    """(date_text, project, department, task, hours) lines as raw timesheet rows of one workbook."""
    return [
        ("timesheets/2024/W29/team.xlsx", i + 1, LOADED, d, p, None, dep, task, h)
        for i, (d, p, dep, task, h) in enumerate(lines)
    ]


def write_inputs(
    spark: SparkSession,
    folder: str,
    timesheet: list[tuple],
    gs: list[tuple],
    iss: list[tuple],
    salaries: list[tuple] | None = None,
    project_snapshots: list[tuple] | None = None,
    department_snapshots: list[tuple] | None = None,
) -> str:
    """Write one set of input tables under ``folder``; return the folder."""
    tables = {
        "timesheet": (timesheet, TIMESHEET_SCHEMA),
        "gs_register": (gs, REGISTER_SCHEMA),
        "iss_register": (iss, REGISTER_SCHEMA),
        "salaries": (salaries if salaries is not None else SALARIES, "department string, salary double"),
        "row_colors": (ROW_COLORS, "row_index bigint, color_code string, priority int"),
        "color_status": (COLOR_STATUS, "color_code string, status string"),
        "project_snapshots": (project_snapshots or [], PROJECT_SNAPSHOT_SCHEMA),
        "department_snapshots": (department_snapshots or [], DEPARTMENT_SNAPSHOT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def register_row(index: int, code, price, cost, name: str = "Project") -> tuple:
    return ("registers/book.xlsx", index, code, name, price, cost, None, None)
