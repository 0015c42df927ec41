"""Validate score exports and convert them into points for a gradebook column.

A per-problem export has one row per email and problem, and a totals export one row per login. Both
are first aggregated to one row per *person* (that email or login), then processed the same way.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.columns import is_false_or_null
from gradeloom.functions.numbers import (
    percent_to_fraction,
    parse_percent,
    clipped_ratio,
)
from gradeloom.operators.gradebook import (
    IDENTITY_COLUMNS,
    join_roster_emails,
    filter_student_rows,
)
from gradeloom.operators.joins import join_aggregated, anti_join
from gradeloom.operators.keys import (
    CELL_KEY,
    COURSE_KEY,
    FILE,
    LOGIN_KEY,
    PERSON_KEY,
    STUDENT_ROW_KEY,
)
from gradeloom.policy import DEFAULT_POLICY, Policy

PER_PROBLEM = "per_problem"
TOTALS = "totals"

_EXPORT_KEY = [*FILE, "kind"]


def aggregate_exports(
    problem_scores: DataFrame,
    total_scores: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    kind: str | None = None,
) -> DataFrame:
    """Aggregate scores by export, person and problem in one pass, optionally filtered by ``kind``.

    Each row has a ``rows`` count, an ``unreadable`` flag for unparseable scores, and either the
    ``percent`` of a per-problem export or the ``fraction`` of a totals export. A file that appears
    in both tables is treated as a per-problem export.
    """
    row_count = F.count("*").alias("rows")
    percent = parse_percent(F.col("score_raw"), policy.percent_reading)
    per_problem = (
        problem_scores.withColumn("percent", percent)
        .groupBy(*FILE, F.col("email").alias("person"), "problem_id")
        .agg(
            row_count,
            F.sum("percent").alias("percent"),
            F.count("percent").alias("readable"),
        )
        .withColumns(
            {
                "kind": F.lit(PER_PROBLEM),
                "unreadable": F.col("readable") < F.col("rows"),
            }
        )
        .drop("readable")
    )
    totals = (
        total_scores.groupBy(*FILE, F.col("user_id").alias("person"))
        .agg(
            row_count,
            F.max(clipped_ratio(F.col("total_score"), F.col("max_points"))).alias(
                "fraction"
            ),
        )
        .withColumn("kind", F.lit(TOTALS))
    )
    if kind == TOTALS:
        totals = anti_join(totals, problem_scores, FILE)
    aggregated_scores = per_problem.unionByName(totals, allowMissingColumns=True)
    return (
        aggregated_scores
        if kind is None
        else aggregated_scores.where(F.col("kind") == kind)
    )


def validate_exports(aggregated_scores: DataFrame) -> DataFrame:
    """Return each export's ``kind``, ``export_rows``, ``problems`` count and ``fault``, if any.

    An unparseable score or a duplicate key invalidates the whole export, since the intended value
    cannot be determined.
    """
    is_totals = F.col("is_totals")
    is_per_problem = ~F.min("is_totals")
    has_key = F.isnotnull("person") & (is_totals | F.isnotnull("problem_id"))

    def aggregate_preferring_per_problem(
        agg_fn: Callable[[Column], Column], name: str
    ) -> Column:
        return F.coalesce(agg_fn(F.when(~is_totals, F.col(name))), agg_fn(F.col(name)))

    has_duplicates = aggregate_preferring_per_problem(F.max, "repeats")
    rejection_reason = F.when(F.max("unreadable"), "bad_score").when(
        has_duplicates, "repeated_key"
    )
    return (
        aggregated_scores.withColumn("is_totals", F.col("kind") == TOTALS)
        .groupBy(*FILE, "is_totals", "problem_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("unreadable").alias("unreadable"),
            F.max(has_key & (F.col("rows") > 1)).alias("repeats"),
        )
        .groupBy(FILE)
        .agg(
            F.when(is_per_problem, PER_PROBLEM).otherwise(TOTALS).alias("kind"),
            aggregate_preferring_per_problem(F.sum, "rows").alias("export_rows"),
            F.count("problem_id").alias("problems"),
            rejection_reason.alias("fault"),
        )
    )


def aggregate_person_results(aggregated_scores: DataFrame) -> DataFrame:
    """Return one result per export and person. Results are only meaningful for valid exports.

    The result is a summed ``percent`` for a per-problem export or a ``fraction`` for a totals one.
    """
    problem_percent = F.when(F.isnotnull("problem_id"), F.col("percent"))
    return aggregated_scores.groupBy(*_EXPORT_KEY, "person").agg(
        F.sum(problem_percent).alias("percent"), F.max("fraction").alias("fraction")
    )


def assign_run_status(resolved_runs: DataFrame, exports: DataFrame) -> DataFrame:
    """Add the export's ``kind`` and a final ``status`` to each run after column resolution."""
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.isnull("kind"), "unknown_export")
        .otherwise(F.coalesce("fault", F.lit("ok")))
    )
    return join_aggregated(resolved_runs, exports, FILE, "left").select(
        "run_id",
        *_EXPORT_KEY,
        "run_at",
        "col_no",
        "header",
        "points_possible",
        "problems",
        F.zeroifnull("export_rows").alias("export_rows"),
        status.alias("status"),
    )


def get_student_join_keys(gradebook: DataFrame, roster: DataFrame) -> DataFrame:
    """Return student rows with the ``person`` join key (email or login) for each export ``kind``."""
    by_email = (
        join_roster_emails(gradebook, roster)
        .select(*STUDENT_ROW_KEY, *IDENTITY_COLUMNS, "email", "roster_row")
        .withColumns({"kind": F.lit(PER_PROBLEM), "person": F.col("email")})
    )
    by_login = (
        filter_student_rows(gradebook)
        .select(*STUDENT_ROW_KEY, *IDENTITY_COLUMNS)
        .withColumns({"kind": F.lit(TOTALS), "person": F.col("user_id")})
    )
    return by_email.unionByName(by_login, allowMissingColumns=True)


def build_import_rows(
    runs: DataFrame, results: DataFrame, students: DataFrame
) -> DataFrame:
    """Build the import table for each accepted run.

    All students from ``get_student_join_keys`` are included, with null points if there is no result.
    """
    run_students = students.join(runs, [*COURSE_KEY, "kind"])
    return join_aggregated(
        run_students, results, [*_EXPORT_KEY, "person"], "left"
    ).select(
        "run_id",
        *COURSE_KEY,
        "kind",
        "row_no",
        "roster_row",
        *IDENTITY_COLUMNS,
        "email",
        "header",
        _points(),
    )


def get_graded_cells(
    runs: DataFrame, results: DataFrame, students: DataFrame
) -> DataFrame:
    """Return only the cells that each accepted run grades, using each student's highest result."""
    return (
        results.join(runs, _EXPORT_KEY)
        .select("run_id", *COURSE_KEY, "col_no", "kind", "person", _points())
        .join(students, [*COURSE_KEY, "kind", "person"])
        .groupBy("run_id", *CELL_KEY)
        .agg(F.max("points").alias("points"))
        .where(F.isnotnull("points"))
    )


def summarize_runs(runs: DataFrame, graded_cells: DataFrame) -> DataFrame:
    """Return each run's status; for accepted runs, ``graded`` counts ``get_graded_cells`` rows."""
    graded_count = F.when(F.col("status") == "ok", F.zeroifnull("count")).alias(
        "graded"
    )
    return runs.join(graded_cells.groupBy("run_id").count(), "run_id", "left").select(
        "run_id", *_EXPORT_KEY, "export_rows", "status", graded_count
    )


def find_unmatched_people(
    problem_scores: DataFrame,
    total_scores: DataFrame,
    gradebook: DataFrame,
    roster: DataFrame,
) -> DataFrame:
    """Return people in the exports who match no gradebook student, with the ``cause``."""
    logins = (
        filter_student_rows(gradebook)
        .select(LOGIN_KEY)
        .distinct()
        .withColumn("arrives", F.lit(True))
    )
    emails = (
        join_aggregated(roster, logins, LOGIN_KEY, "left")
        .groupBy(PERSON_KEY)
        .agg((F.count("arrives") > 0).alias("arrives"))
    )

    def find_unmatched(
        source: str, scores: DataFrame, key: str, lookup: DataFrame, missing_cause: str
    ) -> DataFrame:
        people = scores.groupBy(*FILE, key).agg(F.count("*").alias("export_rows"))
        cause = (
            F.when(F.isnull(key), "no_key")
            .when(F.isnull("arrives"), missing_cause)
            .otherwise("not_in_gradebook")
        )
        return (
            join_aggregated(people, lookup, [*COURSE_KEY, key], "left")
            .where(is_false_or_null(F.col("arrives")))
            .withColumns(
                {"source": F.lit(source), "person": F.col(key), "cause": cause}
            )
            .select("source", *FILE, "person", "cause", "export_rows")
        )

    return find_unmatched(
        "problem_scores", problem_scores, "email", emails, "not_in_roster"
    ).unionByName(
        find_unmatched(
            "total_scores", total_scores, "user_id", logins, "not_in_gradebook"
        )
    )


def _points() -> Column:
    fraction = F.coalesce(
        "fraction", percent_to_fraction(F.col("percent"), F.col("problems"))
    )
    return (fraction * F.col("points_possible")).alias("points")
