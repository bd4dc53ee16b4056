"""Tunable parameters of the analysis, with the firm's established defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisParams:
    """Every number the analysis depends on, in one immutable place."""

    # Labour costing: yearly salary divided by this many working hours.
    hours_per_year: float = 2080.0

    # Profit margin in percent is clipped to [-margin_cap, margin_cap].
    margin_cap: float = 200.0

    # Imputation: the forest is used only with more than this many complete rows.
    min_complete_for_forest: int = 10
    forest_trees: int = 100
    forest_seed: int = 42
    forest_max_depth: int = 10
    forest_max_bins: int = 32
    # More tree nodes per pass over the data, and node ids cached between levels:
    # fewer passes for deep trees, same forest.
    forest_max_memory_mb: int = 1024
    forest_cache_node_ids: bool = True
    # Training rows are laid out in ceil(rows / this) partitions in a fixed order, so a
    # fit is repeatable for the same data and its parallelism grows with the data, up to
    # a number of partitions from which on sending their tree statistics costs more.
    forest_rows_per_partition: int = 2_500
    forest_most_partitions: int = 16

    # Cost imputation from the type's cost ratio, adjusted per department above the mean.
    default_cost_ratio: float = 0.8
    department_cost_step: float = 0.02
    cost_ratio_floor: float = 0.6
    cost_ratio_ceiling: float = 0.95

    # Median imputation when no complete project exists at all.
    fallback_price: float = 1_000_000.0
    fallback_cost: float = 800_000.0

    # Listings and reports.
    top_n: int = 10
    profit_list_n: int = 20
    name_width: int = 50
    histogram_bins: int = 30
    box_whisker_factor: float = 1.5

    # Recommendation thresholds; every comparison is strict.
    efficiency_std_threshold: float = 100.0
    fail_rate_threshold: float = 10.0
    overload_factor: float = 1.5
    low_margin_threshold: float = 15.0
    labor_share_threshold: float = 40.0

    # Period alerts.
    low_efficiency_threshold: float = 100.0
    top_departments_n: int = 10


DEFAULT_PARAMS = AnalysisParams()
