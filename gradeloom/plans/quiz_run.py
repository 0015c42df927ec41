"""A single grading run over every course's quiz, and its derived results."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.operators import (
    attendance,
    gradebook,
    questions,
    reconcile,
    rules,
    scoring,
)
from gradeloom.operators.attempts import inspect_files, parse_attempts
from gradeloom.operators.keys import FILE, PERSON_KEY, SITTING_KEY
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sizing import tune_partitions_for_sort, repartition_if_small
from gradeloom.sources.tables import CourseTables
from gradeloom.workspace import materialize, run_concurrently

Transform = Callable[[DataFrame], DataFrame]


class QuizRun:
    """Composes the quiz operators into a pipeline. Results are built lazily and cached.

    The attempt log is by far the largest input. It is parsed once to build ``tally``, from which
    all grades and statistics are derived. Only audits, which list individual attempts, reparse it.

    Args:
        aggregate_fn: Aggregates the validated attempts into ``tally``. Override it for runs that
            need more than the best score of each answer.
    """

    def __init__(
        self,
        tables: CourseTables,
        policy: Policy = DEFAULT_POLICY,
        aggregate_fn: Transform = scoring.aggregate_answers,
    ):
        self.tables = tables
        self.policy = policy
        self._tally_with = aggregate_fn

    @classmethod
    def with_questions(
        cls, tables: CourseTables, policy: Policy = DEFAULT_POLICY
    ) -> "QuizRun":
        """Create a run that also parses problem titles, as required by ``question_scores``."""
        return cls(
            tables,
            policy,
            partial(questions.aggregate_answers_with_questions, policy=policy),
        )

    @cached_property
    def attempts(self) -> DataFrame:
        """The parsed attempt log."""
        return parse_attempts(
            repartition_if_small(self.tables.quiz_attempts, *PERSON_KEY), self.policy
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The parsed attendance lines."""
        return attendance.parse_lines(self.tables.attendance, self.policy)

    def check(
        self, select_lines: Transform = attendance.reduce_to_deciding_lines
    ) -> DataFrame:
        """Validate attempts for scoring against the selected lines; invalid files are included."""
        lines = select_lines(self.lines)
        return rules.validate_for_scoring(
            self.attempts, lines, self.tables.courses, self.policy
        )

    def verdicts(
        self,
        rejected: DataFrame | None = None,
        people: DataFrame | None = None,
        select_lines: Transform = attendance.select_rule_columns,
    ) -> DataFrame:
        """Validate attempts for an audit, filtered by ``rejected`` files and ``people``."""
        lines = select_lines(self.lines)
        courses = self.tables.courses
        return rules.validate_for_audit(
            self.attempts, lines, courses, self.policy, rejected=rejected, people=people
        )

    def inspect_files(self) -> DataFrame:
        """Return every file with its rejection reason, if any, without computing scores."""
        return inspect_files(self.attempts, self.lines, self.policy)

    def faulty_files(self) -> DataFrame:
        """Return the files rejected by ``inspect_files``, with their first invalid row."""
        return self.inspect_files().dropna(subset="reason")

    @cached_property
    def tally(self) -> DataFrame:
        """The attempts aggregated to one row per file, email and problem."""
        return materialize(self._tally_with(self.check()))

    @cached_property
    def rejected(self) -> DataFrame:
        """The invalid files found in ``tally``, with their rejection reason."""
        return materialize(scoring.find_rejected_files(self.tally))

    @cached_property
    def sittings(self) -> DataFrame:
        """The total score per email and file."""
        return scoring.compute_sitting_totals(self.tally)

    @cached_property
    def best_totals(self) -> DataFrame:
        """The highest total score per email and course."""
        return scoring.best_totals(self.sittings)

    @cached_property
    def question_scores(self) -> DataFrame:
        """Each sitting's scores on the standard questions; see ``with_questions``."""
        return questions.score_questions(self.tally, self.policy)

    @cached_property
    def score_matrix(self) -> DataFrame:
        """The question scores in wide format for staff, with one column per question."""
        return questions.build_score_matrix(
            self.question_scores, self.tables.roster, self.policy
        )

    @cached_property
    def quizzes(self) -> DataFrame:
        """Every course with its rule settings and the resolution status of its quiz column."""
        tables = self.tables
        requests = tables.courses.withColumnRenamed("quiz_assignment_id", "wanted")
        resolved = gradebook.resolve_columns(
            requests, tables.gradebook_columns, tables.gradebook
        )
        return materialize(rules.fill_default_settings(resolved))

    @property
    def targets(self) -> DataFrame:
        """The ``quizzes`` that have a gradebook column with points."""
        return self.quizzes.where("status = 'ok'")

    @cached_property
    def grades(self) -> DataFrame:
        """The points per gradebook student and roster line."""
        totals, targets = run_concurrently(
            self.tables.spark, lambda: self.best_totals, lambda: self.targets
        )
        students = gradebook.join_roster_emails(
            self.tables.gradebook, self.tables.roster
        )
        return materialize(gradebook.scale_totals_to_points(students, targets, totals))

    @cached_property
    def ungraded_sittings(self) -> DataFrame:
        """The sittings of submitters who received no points."""
        grades = self.grades
        return materialize(
            reconcile.ungraded_sittings(self.tally, grades, self.targets)
        )

    def audit_of_ungraded(self) -> DataFrame:
        """Return the rule failures of submitters who received no points."""
        ungraded = self.ungraded_sittings
        return rules.build_failure_audit(self.verdicts(self.rejected, ungraded))

    def explain_ungraded(self, failure_reasons: DataFrame) -> DataFrame:
        """List everyone without a grade and the cause, given each sitting's failure ``reason``."""
        non_submitters = reconcile.find_non_submitters(self.grades, self.tally)
        return reconcile.explain_ungraded(
            self.ungraded_sittings, non_submitters, failure_reasons, self.rejected
        )


class AuditedRun(QuizRun):
    """A run with question scores and a full audit that reads and shuffles the log only once.

    An attempt is valid if it passes against any attendance line, so ``tally`` can be derived from
    the audit's validation results.
    """

    def __init__(self, tables: CourseTables, policy: Policy = DEFAULT_POLICY):
        super().__init__(tables, policy)

    @cached_property
    def _judged(self) -> DataFrame:
        """The ``tally`` rows plus each distinct ``failed`` attempt, counted in ``copies``."""
        tune_partitions_for_sort(self.tables.quiz_attempts)
        rows = rules.append_failure_rows(self.verdicts())
        row_count = F.count("*").alias("copies")
        return materialize(
            questions.aggregate_answers_with_questions(
                rows, self.policy, row_count, apart=["failed", "evidence"]
            )
        )

    @cached_property
    def tally(self) -> DataFrame:
        """The attempts aggregated to one row per file, email and problem."""
        return self._judged.where(~F.col("failed")).drop("failed", "evidence", "copies")

    def audit(self) -> DataFrame:
        """Return the rule failures of all attempts, excluding rejected files."""
        exploded_copies = F.explode(
            F.array_repeat(F.lit(True), F.col("copies").cast("int"))
        )
        failed = self._judged.where("failed").join(self.rejected, FILE, "left_anti")
        return rules.build_failure_audit(
            failed.select(*SITTING_KEY, "evidence.*", exploded_copies)
        )
