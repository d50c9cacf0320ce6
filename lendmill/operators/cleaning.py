"""Cleaning of the raw string export into typed, labelled loans without nulls or outliers."""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from lendmill.functions.loans import (
    EMPLOYMENT_YEARS,
    is_finished,
    label,
    label_text,
    whole_employment_years,
)
from lendmill.functions.numeric import sum_or_zero
from lendmill.functions.parsing import all_numeric, parse_number_unchecked, parse_number
from lendmill.functions.sqltext import quoted
from lendmill.operators.imputation import fill_nulls_by_group, group_medians_and_modes
from lendmill.operators.joins import join_dimension
from lendmill.operators.profiling import null_profile
from lendmill.schema import (
    ATTRIBUTES,
    DESCRIPTIVE_COLUMNS,
    FEATURES,
    LABEL,
    LABEL_TEXT,
    NUMBER_TYPES,
    OUTCOME_COLUMNS,
    existing_columns,
    require_columns,
)

log = logging.getLogger(__name__)

# Columns whose null ratio among finished loans exceeds this threshold are dropped.
MAX_NULL_RATIO = 0.2

# Outlier thresholds for income, debt-to-income ratio, account counts, and revolving utilisation and balance.
UPPER_LIMITS = {
    "annual_inc": 270_000,
    "dti": 60,
    "open_acc": 50,
    "total_acc": 100,
    "revol_util": 120,
    "revol_bal": 270_000,
}

_REQUIRED_COLUMNS = (
    "loan_status",
    "addr_state",
    "emp_length",
    "last_pymnt_d",
    "issue_d",
    *FEATURES,
    *ATTRIBUTES,
)


def label_finished(raw_df: DataFrame) -> DataFrame:
    """Filter to loans with a known outcome and add the numeric and text label columns."""
    return raw_df.filter(is_finished()).withColumns(
        {LABEL: label(), LABEL_TEXT: label_text()}
    )


def with_region(df: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Add ``region`` by looking up ``addr_state``. Unmatched states get null."""
    return join_dimension(
        df, state_regions.select("addr_state", "region"), "addr_state"
    )


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the export's numeric columns to their declared types. Unparseable values become null."""
    columns = existing_columns(df, NUMBER_TYPES)
    return df.withColumns(
        {name: parse_number(col(name), NUMBER_TYPES[name]) for name in columns}
    )


def within_limits(limits: Mapping[str, float] = UPPER_LIMITS) -> Column:
    """Build a predicate checking that no value exceeds its upper limit. Nulls do not pass."""
    return reduce(
        operator.and_, [col(name) <= limit for name, limit in limits.items()], lit(True)
    )


def profile_nulls(
    df: DataFrame, columns: Sequence[str], max_null_ratio: float = MAX_NULL_RATIO
) -> DataFrame:
    """Compute ``null_count`` and ``null_ratio`` per column, flagging those above ``max_null_ratio`` as ``dropped``."""
    is_sparse = coalesce(col("null_ratio") > max_null_ratio, lit(False))
    return null_profile(df, columns).select(
        "column_name", "null_count", "null_ratio", is_sparse.alias("dropped")
    )


def dropped_columns(profile_df: DataFrame) -> list[str]:
    """Return the sorted names of the columns that ``profile_nulls`` flagged as dropped."""
    return sorted(row.column_name for row in profile_df.filter("dropped").collect())


@dataclass(frozen=True)
class CleaningPlan:
    """Cleaning stages for one export. ``prepared`` holds the finished loans after imputation and before casting."""

    export: DataFrame
    prepared: DataFrame
    sparse_columns: list[str]
    limits: Mapping[str, float]

    def complete(self) -> DataFrame:
        """Return typed loans with no null or unparseable values in the remaining columns."""
        return self._typed(self.prepared.filter(self._is_complete()))

    def cleaned(self) -> DataFrame:
        """Return the complete loans with outliers removed, keeping all remaining columns."""
        return self.complete().filter(within_limits(self.limits))

    def funnel(self) -> DataFrame:
        """Count rows remaining and removed per step in one pass, by tagging each row with the step that drops it."""
        steps = ["raw", "status", "complete", *self.limits]
        step_numbers = {step: number for number, step in enumerate(steps, start=1)}
        drop_step = when(~col("_complete"), step_numbers["complete"])
        for name, limit in self.limits.items():
            drop_step = drop_step.when(col(name) > limit, step_numbers[name])
        finished_df = self._typed(
            self.prepared.withColumn("_complete", self._is_complete())
        )
        tagged_df = finished_df.select(
            drop_step.otherwise(len(steps) + 1).alias("lost_at")
        ).union(self.export.filter(~is_finished()).select(lit(step_numbers["status"])))
        step_stats = [
            struct(
                lit(number).alias("step_no"),
                lit(step).alias("step"),
                sum_or_zero(when(col("lost_at") > number, col("count"))).alias(
                    "rows_left"
                ),
                sum_or_zero(when(col("lost_at") == number, col("count"))).alias(
                    "rows_removed"
                ),
            )
            for step, number in step_numbers.items()
        ]
        return (
            tagged_df.groupBy("lost_at")
            .count()
            .agg(array(*step_stats).alias("lines"))
            .select(inline("lines"))
        )

    def _number_types(self) -> dict[str, str]:
        return {
            name: NUMBER_TYPES[name]
            for name in existing_columns(self.prepared, NUMBER_TYPES)
        }

    def _is_complete(self) -> Column:
        numeric_types = self._number_types()
        not_null_sql = " AND ".join(
            f"{quoted(c)} IS NOT NULL"
            for c in self.prepared.columns
            if c not in numeric_types
        )
        return expr(not_null_sql) & all_numeric(numeric_types)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: parse_number_unchecked(c, dtype)
                for c, dtype in self._number_types().items()
            }
        )


def plan_cleaning(
    raw_df: DataFrame,
    state_regions: DataFrame,
    max_null_ratio: float = MAX_NULL_RATIO,
    limits: Mapping[str, float] = UPPER_LIMITS,
) -> CleaningPlan:
    """Build a cleaning plan by profiling the export for sparse columns and per-region imputation values.

    Columns required by the cleaned table or by a cleaning step are never dropped as sparse.
    """
    required_cols = (*_REQUIRED_COLUMNS, *limits)
    require_columns(raw_df, required_cols, "the export")
    excluded_cols = (*OUTCOME_COLUMNS, *DESCRIPTIVE_COLUMNS)
    optional_cols = [
        name for name in raw_df.columns if name not in required_cols + excluded_cols
    ]
    finished_df = label_finished(raw_df)
    sparse_cols = (
        dropped_columns(profile_nulls(finished_df, optional_cols, max_null_ratio))
        if optional_cols
        else []
    )
    log.info("columns dropped as sparse: %s", ", ".join(sparse_cols) or "none")

    pruned_df = finished_df.withColumn("emp_length_int", whole_employment_years()).drop(
        *sparse_cols, *excluded_cols
    )
    loans = with_region(pruned_df, state_regions)
    emp_years_range = range(int(max(EMPLOYMENT_YEARS.values())) + 1)
    fill_values_df = group_medians_and_modes(
        loans, "region", "emp_length_int", emp_years_range, "last_pymnt_d"
    )
    return CleaningPlan(
        raw_df,
        fill_nulls_by_group(loans, "region", fill_values_df),
        sparse_cols,
        limits,
    )
