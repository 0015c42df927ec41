"""Compare quiz results under alternative rules. All scenarios share one pass over the attempts."""

from collections.abc import Collection, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.clock import to_interval
from gradeloom.functions.columns import is_false_or_null, literal_at
from gradeloom.functions.numbers import (
    percent_to_fraction,
    is_higher_grade,
    parse_percent,
    is_same_grade,
)
from gradeloom.operators.attempts import RejectionCode
from gradeloom.operators.attendance import count_weighted_attempts
from gradeloom.operators.keys import (
    ANSWER_KEY,
    COURSE_KEY,
    FILE,
    PERSON_KEY,
    PROBLEM_KEY,
    SITTING_KEY,
)
from gradeloom.operators.rules import passes_enforced_rules
from gradeloom.operators.scoring import most_severe_fault, value_if_counted
from gradeloom.workspace import materialize


class GradingScenario(NamedTuple):
    """Expressions for grading an attempt: its ``percent`` (null if not counted) and ``fault``."""

    percent: Column
    fault: Column


def build_grading_scenario(
    counts: Column | None = None, is_part: Column | None = None
) -> GradingScenario:
    """Build a scenario for attempts matching ``is_part``, adding the validity rule ``counts``."""
    counts, is_part = (
        F.lit(True) if predicate is None else predicate
        for predicate in (counts, is_part)
    )
    is_valid = F.col("valid") & counts & is_part
    return GradingScenario(
        value_if_counted("percent", is_valid), F.when(is_part, F.col("fault"))
    )


def compare_grading_scenarios(
    checked: DataFrame, old: GradingScenario, new: GradingScenario
) -> DataFrame:
    """Return the people whose best total differs between two scenarios, with the ``effect``."""
    scenario_names = ("old", "new")
    graded = checked.select(*ANSWER_KEY, *old, *new).toDF(
        *ANSWER_KEY, "old", "old_fault", "new", "new_fault"
    )
    agg_exprs = [F.max(name).alias(name) for name in scenario_names]
    agg_exprs += [
        F.min(f"{name}_fault").alias(f"{name}_fault") for name in scenario_names
    ]
    answer_aggregates = materialize(graded.groupBy(ANSWER_KEY).agg(*agg_exprs))
    problem_counts = {
        f"problems_with_{name}": F.when(F.count(f"{name}_fault") == 0, F.count(name))
        for name in scenario_names
    }
    file_stats = materialize(
        answer_aggregates.groupBy(PROBLEM_KEY)
        .agg(*agg_exprs)
        .groupBy(FILE)
        .agg(*_alias_columns(problem_counts))
    )
    old_total = F.get("best_totals", 0)
    new_total = F.get("best_totals", 1)
    effect = (
        F.when(old_total.isNull(), "added")
        .when(new_total.isNull(), "erased")
        .when(new_total > old_total, "raised")
        .otherwise("lowered")
    )
    return (
        _compute_best_totals(answer_aggregates, file_stats, scenario_names)
        .where(
            F.coalesce(old_total, new_total).isNotNull()
            & is_false_or_null(is_same_grade(old_total, new_total))
        )
        .select(*PERSON_KEY, old_total, new_total, effect)
        .toDF(*PERSON_KEY, "old_total", "new_total", "effect")
    )


def compare_parsing_modes(checked: DataFrame, old: str, new: str) -> DataFrame:
    """Run ``compare_grading_scenarios`` for two score parsing modes; see ``parse_percent``."""
    fault = F.col("fault")
    time_fault = F.when(F.isnull("submitted_at"), RejectionCode.BAD_TIME)
    time_fault = time_fault.when(F.col("bad_time_out"), RejectionCode.BAD_TIME_OUT)
    non_score_fault = F.when(fault == RejectionCode.BAD_SCORE, time_fault).otherwise(
        fault
    )

    def build_scenario(mode: str) -> GradingScenario:
        score_fault = F.when(F.isnull(mode), RejectionCode.BAD_SCORE)
        return GradingScenario(
            value_if_counted(mode), F.least(non_score_fault, score_fault)
        )

    percent_exprs = {
        mode: parse_percent(F.col("score_raw"), mode) for mode in (old, new)
    }
    return compare_grading_scenarios(
        checked.withColumns(percent_exprs), build_scenario(old), build_scenario(new)
    )


def compare_rule_modes(checked: DataFrame) -> DataFrame:
    """Compare each course's results with the attendance and version rules enforced or only logged.

    The baseline for counting changes is the mode that enforces both.
    """
    modes = list(product((True, False), repeat=2))
    scenarios = [
        passes_enforced_rules(
            F.col("late"), F.lit(enforce_attendance), F.lit(enforce_version)
        )
        for enforce_attendance, enforce_version in modes
    ]
    attendance_modes, version_modes = zip(*modes)
    return _compare(checked, scenarios, counts={}).select(
        *COURSE_KEY,
        literal_at(attendance_modes, F.col("scenario")).alias("enforce_attendance"),
        literal_at(version_modes, F.col("scenario")).alias("enforce_version"),
        "scored",
        "mean_total",
        "gained",
        "raised",
        "lowered",
    )


def compare_grace_periods(
    checked: DataFrame, grace_periods: Sequence[int]
) -> DataFrame:
    """Compare each course's results across grace periods (in seconds), with the first as baseline.

    A longer grace period can lower a total by adding a problem to a file's denominator. ``checked``
    must have been validated against weighted attendance rows so that late attempts can be counted.
    """
    late_predicates = [
        F.col("submitted_at") > F.col("due_at") + to_interval(seconds)
        for seconds in grace_periods
    ]
    enforcement_flags = F.col("enforce_attendance"), F.col("enforce_version")
    scenarios = [
        passes_enforced_rules(is_late, *enforcement_flags)
        for is_late in late_predicates
    ]
    counts = {
        f"late_{i}": count_weighted_attempts(is_late)
        for i, is_late in enumerate(late_predicates)
    }
    return _compare(checked, scenarios, counts).select(
        *COURSE_KEY,
        literal_at(grace_periods, F.col("scenario")).alias("grace"),
        F.get(F.array(*counts), "scenario").alias("late"),
        "scored",
        "mean_total",
        "raised",
        "lowered",
    )


def _compare(
    checked: DataFrame, scenarios: Sequence[Column], counts: dict[str, Column]
) -> DataFrame:
    """Compute metrics per course and ``scenario``, using the first scenario as the baseline.

    Each scenario is a validity predicate and stays in its own column until the final step, so
    adding scenarios does not shuffle more rows. ``counts`` are additional aggregates over attempts,
    summed across the course's accepted files.
    """
    percent_exprs = {
        f"percent_{i}": F.max(value_if_counted("percent", is_valid))
        for i, is_valid in enumerate(scenarios)
    }
    answer_aggregates = materialize(
        checked.groupBy(ANSWER_KEY).agg(
            most_severe_fault(), *_alias_columns(percent_exprs | counts)
        )
    )
    file_stats = materialize(_summarize_files(answer_aggregates, percent_exprs, counts))
    is_accepted = F.isnull("fault")
    person_totals = _compute_best_totals(
        answer_aggregates, file_stats.where(is_accepted), percent_exprs
    )
    scenario_metrics = F.array(
        *map(_aggregate_scenario_metrics, range(len(scenarios)))
    ).alias("outcomes")
    sum_exprs = {
        name: F.zeroifnull(F.sum(F.when(is_accepted, F.col(name)))) for name in counts
    }
    return (
        person_totals.unionByName(file_stats, allowMissingColumns=True)
        .groupBy(COURSE_KEY)
        .agg(scenario_metrics, *_alias_columns(sum_exprs))
        .select(*COURSE_KEY, *counts, F.inline("outcomes"))
    )


def _summarize_files(
    answer_aggregates: DataFrame, percent_cols: Collection[str], counts: Collection[str]
) -> DataFrame:
    """Compute each file's fault, summed ``counts`` and scored problem count per percent column."""
    sum_exprs = {name: F.sum(name) for name in counts}
    max_exprs = {name: F.max(name) for name in percent_cols}
    problem_counts = {f"problems_with_{name}": F.count(name) for name in percent_cols}
    return (
        answer_aggregates.groupBy(PROBLEM_KEY)
        .agg(most_severe_fault(), *_alias_columns(max_exprs | sum_exprs))
        .groupBy(FILE)
        .agg(most_severe_fault(), *_alias_columns(problem_counts | sum_exprs))
    )


def _compute_best_totals(
    answer_aggregates: DataFrame, file_stats: DataFrame, percent_cols: Collection[str]
) -> DataFrame:
    """Compute each person's ``best_totals`` across the given files, one element per scenario."""
    totals = (
        percent_to_fraction(F.col(name), F.col(f"problems_with_{name}"))
        for name in percent_cols
    )
    return (
        answer_aggregates.groupBy(SITTING_KEY)
        .agg(*_alias_columns({name: F.sum(name) for name in percent_cols}))
        .join(file_stats, FILE)
        .groupBy(PERSON_KEY)
        .agg(F.array(*map(F.max, totals)).alias("best_totals"))
    )


def _aggregate_scenario_metrics(scenario: int) -> Column:
    best_total = F.get("best_totals", scenario)
    baseline = F.get("best_totals", 0)
    return F.struct(
        F.lit(scenario).alias("scenario"),
        F.count(best_total).alias("scored"),
        F.avg(best_total).alias("mean_total"),
        F.count_if(best_total.isNotNull() & baseline.isNull()).alias("gained"),
        F.count_if(is_higher_grade(best_total, baseline)).alias("raised"),
        F.count_if(is_higher_grade(baseline, best_total)).alias("lowered"),
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
