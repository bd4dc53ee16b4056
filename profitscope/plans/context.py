"""One analysis over one set of input tables, with its shared intermediate results.

Every report, chart and snapshot reads the same two summaries. ``Analysis``
builds each intermediate once, lazily, so a job that asks for many outputs plans
the timesheet scan and shuffle once. ``write_summaries()`` stores the summaries
when many actions follow, as in the full batch run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from profitscope.operators import clean, costing
from profitscope.operators.impute import flag_complete
from profitscope.operators.summary import attach_effort, financial_summary
from profitscope.params import DEFAULT_PARAMS, AnalysisParams
from profitscope.sources.tables import Inputs, load_inputs


@dataclass
class Analysis:
    """Lazily built intermediate tables of one analysis."""

    inputs: Inputs
    params: AnalysisParams = DEFAULT_PARAMS
    strategy: str = "auto"

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        params: AnalysisParams = DEFAULT_PARAMS,
        strategy: str = "auto",
    ) -> Analysis:
        return cls(load_inputs(spark, folder), params, strategy)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @cached_property
    def timesheet(self) -> DataFrame:
        """The clean timesheet: code extracted, hours parsed, no row dropped."""
        return clean.clean_timesheet(self.inputs.timesheet)

    @cached_property
    def code_department(self) -> DataFrame:
        """Hours, tasks and labour per (code, department): the one timesheet shuffle."""
        return costing.code_department_effort(
            self.timesheet, self.inputs.salaries, self.params.hours_per_year
        )

    @cached_property
    def effort(self) -> DataFrame:
        """Per-code hours, departments, tasks and labour cost."""
        return costing.project_effort_and_labor(self.code_department)

    @cached_property
    def projects(self) -> DataFrame:
        """Both registers, cleaned and combined."""
        i = self.inputs
        return clean.clean_projects(i.gs_register, i.iss_register, i.row_colors, i.color_status)

    @cached_property
    def completeness(self) -> DataFrame:
        """Projects with effort features and completeness flags."""
        return flag_complete(attach_effort(self.projects, self.effort))

    @cached_property
    def financial_summary(self) -> DataFrame:
        """Per-project summary with this analysis' imputation strategy."""
        return financial_summary(self.projects, self.effort, self.params, self.strategy)

    @cached_property
    def department_summary(self) -> DataFrame:
        """Per-department hours, projects, tasks and labour cost."""
        return costing.department_summary(
            self.code_department, self.inputs.salaries, self.params.hours_per_year
        )

    def write_summaries(self, folder: str) -> Analysis:
        """Write both summaries under ``folder`` and read them from there from now on.

        Writing cuts the lineage: the imputation and the timesheet shuffle run once,
        and a lost executor re-reads files instead of recomputing the summaries.
        """
        from profitscope.sources.checkpoints import materialise
        from profitscope.sources.sinks import write_table

        # Both summaries read the one timesheet aggregate; compute it once.
        self.__dict__["code_department"] = materialise(self.code_department)
        for name in ("effort", "completeness", "financial_summary", "department_summary"):
            self.__dict__.pop(name, None)
        write_table(self.financial_summary, f"{folder}/financial_summary")
        write_table(self.department_summary, f"{folder}/department_summary")
        self.__dict__["financial_summary"] = self.spark.read.parquet(f"{folder}/financial_summary")
        self.__dict__["department_summary"] = self.spark.read.parquet(f"{folder}/department_summary")
        return self
