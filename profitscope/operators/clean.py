"""Cleaning raw timesheet and register rows into typed analysis tables.

Raw cells arrive as text exactly as typed. Cleaning never drops a timesheet row;
register rows without a code are dropped only after their sheet positions have
been used to look up the row colour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions.text import PLAIN_NUMBER_PATTERN, code_pattern, extract_project_code, parse_amount, standard_code, strip_edges
from profitscope.operators.ranking import with_positions

PROJECT_COLUMNS = [
    "project_type",
    "source",
    "row_index",
    "project_code",
    "project_name",
    "contract_price",
    "purchase_cost",
    "color_code",
    "status",
]

UNKNOWN = "Unknown"
#: The hours of a week: no timesheet line can hold more.
MOST_WEEKLY_HOURS = 168.0


def register_order() -> list[Column]:
    """The order of register rows: GS before ISS, then workbook, then sheet row."""
    return [
        F.when(F.col("project_type") == "GS", F.lit(0)).otherwise(F.lit(1)),
        F.col("source"),
        F.col("row_index"),
    ]


def register_order_key() -> Column:
    """``register_order`` as one comparable struct, for ``min_by`` / ``max_by``."""
    rank, source, row_index = register_order()
    return F.struct(rank.alias("r"), source.alias("s"), row_index.alias("i"))


def rename_by_position(raw: DataFrame, names: list[str], keep: tuple[str, ...] = ("source", "row_index")) -> DataFrame:
    """Give the leading cell columns standard names, whatever their headers say."""
    cells = [c for c in raw.columns if c not in keep]
    if len(cells) < len(names):
        raise ValueError(f"expected at least {len(names)} cell columns, found {len(cells)}")
    kept = [c for c in keep if c in raw.columns]
    return raw.select(*kept, *[F.col(c).alias(n) for c, n in zip(cells, names)])


def with_row_index(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Add ``row_index``: the 1-based position of each row within its ``source``.

    For raw rows that arrive without positions. The positions come from a
    distributed sort, so a source with a third of all rows is split over tasks.
    """
    return with_positions(df, order_by, by=["source"], name="row_index")


def clean_timesheet(raw: DataFrame, prefixes: tuple[str, ...] = ("GS", "ISS")) -> DataFrame:
    """Extract each row's project code and parse its hours, dropping no row.

    All other columns pass through untouched; ``hours`` is replaced by its parsed
    value and ``project_code`` is added before it.
    """
    passthrough = [c for c in raw.columns if c != "hours"]
    return raw.select(
        *passthrough,
        extract_project_code(F.col("project"), prefixes).alias("project_code"),
        parse_amount(F.col("hours")).alias("hours"),
    )


def coded_timesheet(raw: DataFrame, prefixes: tuple[str, ...] = ("GS", "ISS")) -> DataFrame:
    """The rows of ``clean_timesheet`` that have a project code.

    They are chosen by their text: to filter by the code, Spark would extract it up to three times a row.
    """
    return clean_timesheet(raw.where(F.col("project").rlike(code_pattern(prefixes))), prefixes)


def hours_outcome(hours: Column, most: float = MOST_WEEKLY_HOURS) -> Column:
    """Whether a row's hours, as typed, can be used: missing, unreadable, impossible (below 0 or above ``most``) or accepted."""
    text = strip_edges(hours)
    return (
        F.when(F.coalesce(text, F.lit("")) == "", "missing")
        .when(~text.rlike(PLAIN_NUMBER_PATTERN), "unreadable")
        .when(~parse_amount(hours).between(0, most), "impossible")
        .otherwise("accepted")
    )


def outcome_tally(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per source: its rows, those of each outcome, and the accepted hours, 0 if there are none."""
    good = accepted.select("source", F.lit("accepted").alias("outcome"), "hours")
    rows = good.unionByName(quarantined.select("source", "outcome", F.lit(0.0).alias("hours")))
    counts = [F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in ("accepted", "missing", "unreadable", "impossible")]
    return rows.groupBy("source").agg(F.count(F.lit(1)).alias("num_rows"), *counts, F.sum("hours").alias("accepted_hours"))


def current_loads(raw: DataFrame) -> DataFrame:
    """The raw timesheet rows of each source's latest upload, one for each sheet row.

    Rows of earlier uploads are superseded, also where the latest no longer has their sheet row. Of several
    rows for one sheet row of an upload, the one that is smallest by its cells stays, in whatever order they arrive.
    """
    key = ["source", "row_index", "loaded_at"]
    # One shuffle by workbook serves both windows; a sheet holds about a million rows at most.
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(*[c for c in raw.columns if c not in key]))
    single = raw.repartition("source").withColumn("_copy", copy).where("_copy = 1")
    latest = F.max("loaded_at").over(Window.partitionBy("source"))
    return single.withColumn("_latest", latest).where("loaded_at <=> _latest").select(*raw.columns)


def reconcile_codes(ts: DataFrame, *registers: DataFrame) -> DataFrame:
    """Rows and hours of the clean timesheet by standard code and outcome, adding up to the whole timesheet.

    The first outcome that applies counts: matched (the code is registered as typed), recoverable (registered
    once both are standardised), unregistered, no_code. The rows are aggregated before they meet the registers.
    """
    codes = combine_projects(*[r.select("project_code") for r in registers]).where("project_code is not null")
    exact = codes.select(F.col("project_code").alias("_exact")).distinct()
    standard = codes.select(standard_code(F.col("project_code")).alias("_standard")).where("_standard is not null").distinct()
    booked = ts.groupBy("project_code", standard_code(F.col("project")).alias("standard")).agg(
        F.count(F.lit(1)).alias("num_rows"), F.sum("hours").alias("total_hours"))
    joined = booked.join(exact, F.col("project_code") == F.col("_exact"), "left").join(standard, F.col("standard") == F.col("_standard"), "left")
    outcome = (
        F.when(F.col("_exact").isNotNull(), "matched")
        .when(F.col("_standard").isNotNull(), "recoverable")
        .when(F.coalesce("project_code", "standard").isNotNull(), "unregistered")
        .otherwise("no_code")
    )
    return joined.groupBy(F.coalesce("standard", F.lit("")).alias("standard_code"), outcome.alias("outcome")).agg(
        F.sum("num_rows").alias("num_rows"), F.sum("total_hours").alias("total_hours"))


def latest_row_colors(row_colors: DataFrame) -> DataFrame:
    """One colour per sheet position: the entry listed last (highest priority) wins."""
    return row_colors.groupBy("row_index").agg(
        F.max_by("color_code", "priority").alias("color_code")
    )


def assign_status(register: DataFrame, row_colors: DataFrame, color_status: DataFrame) -> DataFrame:
    """Row position -> colour -> status; unlisted positions and colours are Unknown."""
    colors = latest_row_colors(row_colors)
    statuses = color_status.select("color_code", "status")
    return (
        register.join(colors, "row_index", "left")
        .withColumn("color_code", F.coalesce(F.col("color_code"), F.lit(UNKNOWN)))
        .join(statuses, "color_code", "left")
        .withColumn("status", F.coalesce(F.col("status"), F.lit(UNKNOWN)))
    )


def clean_register(
    raw: DataFrame,
    project_type: str,
    row_colors: DataFrame | None = None,
    color_status: DataFrame | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Typed project rows of one register sheet.

    Steps, in order: apply the optional per-sheet row limit, tag the type, look up
    colour and status by position (when lookups are given), drop rows without a
    code, then parse price and cost. Codes and names are kept as typed.
    """
    df = raw
    if max_rows is not None:
        df = df.where(F.col("row_index") <= F.lit(max_rows))
    df = df.select(
        F.lit(project_type).alias("project_type"),
        "source",
        "row_index",
        "project_code",
        "project_name",
        F.col("contract_price").alias("_price_text"),
        F.col("purchase_cost").alias("_cost_text"),
    )
    if row_colors is not None and color_status is not None:
        df = assign_status(df, row_colors, color_status)
    else:
        df = df.withColumn("color_code", F.lit(None).cast("string")).withColumn(
            "status", F.lit(UNKNOWN)
        )
    return (
        df.where(F.col("project_code").isNotNull())
        .withColumn("contract_price", parse_amount(F.col("_price_text")))
        .withColumn("purchase_cost", parse_amount(F.col("_cost_text")))
        .select(*PROJECT_COLUMNS)
    )


def combine_projects(*registers: DataFrame) -> DataFrame:
    """UNION ALL of the cleaned registers, keeping every row."""
    out = registers[0]
    for other in registers[1:]:
        out = out.unionByName(other)
    return out


def clean_projects(
    gs_register: DataFrame,
    iss_register: DataFrame,
    row_colors: DataFrame,
    color_status: DataFrame,
    gs_max_rows: int | None = None,
    iss_max_rows: int | None = None,
) -> DataFrame:
    """The project table: both registers cleaned, GS with status from row colours."""
    gs = clean_register(gs_register, "GS", row_colors, color_status, gs_max_rows)
    iss = clean_register(iss_register, "ISS", max_rows=iss_max_rows)
    return combine_projects(gs, iss)


CLEAN_TIMESHEET_SQL = r"""
SELECT source, row_index, loaded_at, date_text, project, stage, department, task,
       nullif(regexp_extract(project, '((?:GS|ISS)\p{Nd}+[-\p{L}\p{N}_]*)', 1), '') AS project_code,
       CASE WHEN regexp_full_match(trim(hours), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(hours) AS DOUBLE) ELSE 0 END AS hours
FROM timesheet
"""

CLEAN_PROJECTS_SQL = r"""
WITH colors AS (
  SELECT row_index, arg_max(color_code, priority) AS color_code FROM row_colors GROUP BY row_index
), gs AS (
  SELECT 'GS' AS project_type, g.source, g.row_index, g.project_code, g.project_name,
         g.contract_price AS price_text, g.purchase_cost AS cost_text,
         coalesce(c.color_code, 'Unknown') AS color_code,
         coalesce(s.status, 'Unknown') AS status
  FROM gs_register g
  LEFT JOIN colors c ON c.row_index = g.row_index
  LEFT JOIN color_status s ON s.color_code = coalesce(c.color_code, 'Unknown')
), iss AS (
  SELECT 'ISS' AS project_type, source, row_index, project_code, project_name,
         contract_price AS price_text, purchase_cost AS cost_text,
         CAST(NULL AS VARCHAR) AS color_code, 'Unknown' AS status
  FROM iss_register
), both_sheets AS (SELECT * FROM gs UNION ALL SELECT * FROM iss)
SELECT project_type, source, row_index, project_code, project_name,
       CASE WHEN regexp_full_match(trim(price_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(price_text) AS DOUBLE) ELSE 0 END AS contract_price,
       CASE WHEN regexp_full_match(trim(cost_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(cost_text) AS DOUBLE) ELSE 0 END AS purchase_cost,
       color_code, status
FROM both_sheets
WHERE project_code IS NOT NULL
"""

TIMESHEET_QUALITY_GATE_SQL = r"""
WITH typed AS (
  SELECT source, regexp_replace(coalesce(hours, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS hours FROM timesheet
), judged AS (
  SELECT source, CASE WHEN regexp_full_match(hours, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(hours AS DOUBLE) END AS number, hours
  FROM typed
)
SELECT source, count(*) AS num_rows, count(*) FILTER (number BETWEEN 0 AND 168) AS accepted,
       count(*) FILTER (hours = '') AS missing, count(*) FILTER (hours <> '' AND number IS NULL) AS unreadable,
       count(*) FILTER (number < 0 OR number > 168) AS impossible,
       coalesce(sum(number) FILTER (number BETWEEN 0 AND 168), 0) AS accepted_hours
FROM judged GROUP BY source
"""
