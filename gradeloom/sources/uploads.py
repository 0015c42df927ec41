"""Classify and validate uploaded course files, and parse them into tables.

Each file is decoded once into blocks of rows that include their headers. Everything else is a
projection of those blocks, so reading the rows requires no shuffle.
"""

from collections.abc import Collection
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.functions.columns import first_match, index_of
from gradeloom.functions.numbers import parse_decimal, parse_whole_number
from gradeloom.operators.exports import PER_PROBLEM, TOTALS
from gradeloom.operators.gradebook import FIRST_STUDENT_ROW, IDENTITY_COLUMNS
from gradeloom.operators.joins import join_aggregated
from gradeloom.operators.keys import COURSE_KEY, FILE, SHEET_KEY
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sources.decoding import decode_batches
from gradeloom.sources.folders import UploadedFiles
from gradeloom.sources.layouts import build_layouts
from gradeloom.sources.tables import get_column_names

ROWS_PER_BLOCK = 2000

# Course subfolder that contains the returned attendance forms.
FORM_FOLDER = "attendance/"

_BLOCK_SCHEMA = """course_id BIGINT, path STRING, received_at TIMESTAMP_NTZ, kind STRING,
    size_bytes BIGINT, data_rows BIGINT, file_headers ARRAY<STRING>, leads_file BOOLEAN,
    sheet STRING, headers ARRAY<STRING>, first_row BIGINT, rows ARRAY<ARRAY<STRING>>"""


def path_filters_by_kind() -> dict[str, Column]:
    """Map each file kind to a filter on the exact ``path`` relative to the course folder."""
    path = F.col("path")
    is_csv = path.endswith(".csv")
    is_workbook = path.endswith(".xlsx")
    return {
        "gradebook": path == "gradebook.csv",
        "roster": path == "roster.csv",
        "timetable": path == "timetable.csv",
        "attendance": path == "attendance.xlsx",
        "quiz": path.startswith("quiz_exports/") & is_workbook,
        "scores": path.startswith("score_exports/") & (is_csv | is_workbook),
    }


def decode_files(
    files: UploadedFiles,
    kinds: Collection[str] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Decode files of the given kinds (all files by default) into blocks of rows.

    Each block holds ``rows`` from one ``sheet`` starting at ``first_row``, the sheet's
    ``headers``, and file-level metadata: ``kind``, ``layout``, ``status`` and ``data_rows``.
    Every file, even an unreadable one, has exactly one block with ``leads_file`` set.
    """
    path_filters = path_filters_by_kind()
    path_filter = (
        F.lit(True)
        if kinds is None
        else reduce(or_, (path_filters[kind] for kind in kinds))
    )
    kind = first_match(
        (condition, kind) for kind, condition in path_filters.items()
    ).otherwise("other")
    return _decode(files.read(path_filter).withColumn("kind", kind), policy)


def decode_returned_sheets(
    files: UploadedFiles, folder: str = FORM_FOLDER, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decode returned attendance forms (``<folder><sheet>.csv``) as in ``decode_files``."""
    path = F.col("path")
    sheet = F.regexp_extract(path, rf"\A\Q{folder}\E([^/]+)\.csv\z", 1)
    forms = files.read(path.startswith(folder) & (sheet != ""))
    return _decode(forms.withColumn("kind", F.lit("attendance")), policy).withColumn(
        "sheet", sheet
    )


def get_latest_uploads(initial_uploads: DataFrame, reuploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file across ``course_files`` and ``course_reuploads``.

    Ties on ``received_at`` prefer re-uploads, then the highest ``upload_id``.
    """
    latest = F.max_by(
        F.struct("content", "received_at"), F.struct("received_at", "upload_id")
    )
    uploads = initial_uploads.unionByName(reuploads, allowMissingColumns=True)
    return uploads.groupBy(FILE).agg(latest.alias("latest")).select(*FILE, "latest.*")


class Uploads:
    """Tables derived from decoded files. Only files with status ``ok`` contribute data rows.

    Columns are resolved by header, using the first of any duplicates. Text is preserved as is.
    """

    def __init__(self, blocks: DataFrame, policy: Policy = DEFAULT_POLICY):
        self.blocks = blocks
        self.policy = policy
        self._layouts = build_layouts(policy)

    def statuses(self) -> DataFrame:
        """Return each file's status: ``ok``, ``ignored``, ``unreadable`` or ``missing_header``."""
        data_rows = F.when(_is_ok(), F.col("data_rows")).alias("data_rows")
        return self.blocks.where("leads_file").select(
            *FILE, "kind", "status", data_rows, "size_bytes", "received_at"
        )

    def failures(self) -> DataFrame:
        """Return the files that failed decoding or validation, with the ``reason``."""
        failed_files = self.statuses().where(~F.col("status").isin("ok", "ignored"))
        return failed_files.select(*FILE, "kind", F.col("status").alias("reason"))

    def forms(self) -> DataFrame:
        """List the ``sheet`` of each returned attendance form and whether it is ``usable``."""
        forms = self.blocks.where(F.col("leads_file") & (F.col("kind") == "attendance"))
        return forms.select(*SHEET_KEY, _is_ok().alias("usable"))

    def lacking(self, courses: DataFrame, kinds: Collection[str]) -> DataFrame:
        """Return the ``kinds`` for which each course has no valid file, with the ``reason``."""

        def aggregate_status(kind: str) -> Column:
            priority = F.when(F.col("kind") == kind, F.struct(_is_ok(), "status"))
            status = F.max_by("status", priority)
            reason = F.coalesce(status, F.lit("missing"))
            return F.struct(F.lit(kind).alias("kind"), reason.alias("reason"))

        return (
            self.statuses()
            .unionByName(courses.select(COURSE_KEY), allowMissingColumns=True)
            .groupBy(COURSE_KEY)
            .agg(F.array(*map(aggregate_status, kinds)).alias("states"))
            .select(*COURSE_KEY, F.inline("states"))
            .where(F.col("reason") != "ok")
        )

    def without(self, courses: DataFrame) -> "Uploads":
        """Return these uploads, excluding the given courses."""
        return Uploads(self.blocks.join(courses, COURSE_KEY, "left_anti"), self.policy)

    def together_with(self, other: "Uploads") -> "Uploads":
        """Return the union of these uploads and ``other``."""
        return Uploads(self.blocks.unionByName(other.blocks), self.policy)

    def check_runs(self, runs: DataFrame) -> DataFrame:
        """Add a rejection ``reason`` to each import run, null if its required files are valid."""
        valid_files = self.blocks.where(F.col("leads_file") & _is_ok())
        kind, layout = F.col("kind"), F.col("layout")
        exports = valid_files.where(kind == "scores").select(*FILE, layout)
        course_flags = valid_files.groupBy(COURSE_KEY).agg(
            F.max(kind == "gradebook").alias("has_gradebook"),
            F.max(kind == "roster").alias("has_roster"),
        )
        reason = (
            F.when(layout.isNull(), "unknown_export")
            .when(~F.col("has_gradebook"), "no_gradebook")
            .when((layout == PER_PROBLEM) & ~F.col("has_roster"), "no_roster")
        )
        enriched_runs = join_aggregated(
            runs.join(exports, FILE, "left"), course_flags, COURSE_KEY, "left"
        )
        return enriched_runs.select(*runs.columns, reason.alias("reason"))

    def gradebook(self) -> DataFrame:
        """Return gradebook rows, with non-identity columns in ``headers`` and ``cells`` arrays."""
        return self._rows(self._gradebook_blocks()).select(
            *COURSE_KEY,
            "row_no",
            (F.col("row_no") >= FIRST_STUDENT_ROW).alias("is_student"),
            *IDENTITY_COLUMNS,
            parse_decimal(F.col("integration_id")).alias("integration_id"),
            F.col("other_headers").alias("headers"),
            F.transform("other_places", lambda index: F.get("fields", index)).alias(
                "cells"
            ),
        )

    def gradebook_columns(self) -> DataFrame:
        """Return the index and header of each column in a gradebook's ``cells``."""
        columns = F.posexplode("other_headers").alias("col_no", "header")
        return self._gradebook_blocks().where("leads_file").select(*COURSE_KEY, columns)

    def roster(self) -> DataFrame:
        """Return roster rows."""
        return _with_student_number(self._table("roster", "roster"))

    def timetable(self) -> DataFrame:
        """Return timetable rows."""
        return self._table("timetable", "timetable")

    def attendance(self) -> DataFrame:
        """Return rows from all attendance sheets. Columns missing from a sheet are null."""
        return _with_student_number(self._table("attendance", "attendance"))

    def quiz_attempts(self) -> DataFrame:
        """Return rows from the first sheet of each quiz workbook."""
        return self._table("quiz", "quiz_attempts")

    def scores(self) -> DataFrame:
        """Return score export rows of both kinds. Columns of the other ``kind`` are null."""
        return self._rows(self._blocks_of(PER_PROBLEM, TOTALS)).select(
            *FILE,
            "row_no",
            F.col("layout").alias("kind"),
            "email",
            "problem_id",
            "score_raw",
            "sid",
            "user_id",
            parse_decimal(F.col("total_score")).alias("total_score"),
            parse_decimal(F.col("max_points")).alias("max_points"),
        )

    def empty_exports(self) -> DataFrame:
        """Return header-only score exports and their ``kind``. These are absent from ``scores``."""
        empty_blocks = self._blocks_of(PER_PROBLEM, TOTALS).where(
            F.col("data_rows") == 0
        )
        return empty_blocks.select(*FILE, F.col("layout").alias("kind"))

    def _blocks_of(self, *layout_names: str) -> DataFrame:
        """Return valid blocks for the layouts, with each known header's index in ``places``."""
        layout = F.col("layout")
        header_indices = (
            F.when(layout == name, index_of(F.lit(header), F.col("headers"))).alias(
                column
            )
            for name in layout_names
            for column, header in self._layouts[name].headers.items()
        )
        kinds = {
            "scores" if name in (PER_PROBLEM, TOTALS) else name for name in layout_names
        }
        valid_blocks = self.blocks.where(F.col("kind").isin(kinds) & _is_ok())
        return valid_blocks.withColumn("places", F.struct(*header_indices))

    def _gradebook_blocks(self) -> DataFrame:
        all_indices = F.sequence(F.lit(0), F.size("headers") - 1)
        other_headers = F.transform(
            "other_places", lambda index: F.get("headers", index)
        )
        return (
            self._blocks_of("gradebook")
            .withColumn(
                "other_places", F.array_except(all_indices, F.array("places.*"))
            )
            .withColumn("other_headers", other_headers)
        )

    def _table(self, layout_name: str, table_name: str) -> DataFrame:
        return self._rows(self._blocks_of(layout_name)).select(
            get_column_names(table_name)
        )

    @staticmethod
    def _rows(blocks: DataFrame) -> DataFrame:
        """Explode blocks into numbered rows, with one string column per field in ``places``."""
        column_names = blocks.schema["places"].dataType.names
        return (
            blocks.select("*", F.posexplode("rows").alias("place", "fields"))
            .withColumn("row_no", F.col("first_row") + F.col("place"))
            .withColumns(
                {name: F.get("fields", f"places.{name}") for name in column_names}
            )
        )


def _decode(files: DataFrame, policy: Policy) -> DataFrame:
    kind = F.col("kind")
    delimiter = F.when(kind == "timetable", "\t").when(
        F.col("path").endswith(".csv"), ","
    )
    decoder_input = files.select(
        *FILE,
        "received_at",
        kind,
        F.length("content").cast("bigint").alias("size_bytes"),
        F.when(kind != "other", F.col("content")).alias("content"),
        delimiter.alias("delimiter"),
        (kind == "attendance").alias("all_sheets"),
    )
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    decode = partial(
        decode_batches, schema=to_arrow_schema(schema), rows_per_block=ROWS_PER_BLOCK
    )
    return _add_layout_and_status(decoder_input.mapInArrow(decode, schema), policy)


def _add_layout_and_status(blocks: DataFrame, policy: Policy) -> DataFrame:
    """Add the ``layout`` and ``status`` of each block's file."""
    layouts = build_layouts(policy)
    kind = F.col("kind")
    has_problem_id = F.array_contains(
        "file_headers", layouts[PER_PROBLEM].needed["problem_id"]
    )
    layout = (
        F.when(kind != "scores", kind)
        .when(has_problem_id, PER_PROBLEM)
        .otherwise(TOTALS)
    )
    required_headers = first_match(
        (F.col("layout") == name, F.lit(list(layouts[name].needed.values())))
        for name in layouts
    )
    status = (
        F.when(kind == "other", "ignored")
        .when(F.isnull("data_rows"), "unreadable")
        .when(
            F.size(F.array_except(required_headers, "file_headers")) > 0,
            "missing_header",
        )
        .otherwise("ok")
    )
    return blocks.withColumn("layout", layout).withColumn("status", status)


def _is_ok() -> Column:
    return F.col("status") == "ok"


def _with_student_number(rows: DataFrame) -> DataFrame:
    return rows.withColumn("student_num", parse_whole_number(F.col("student_num")))
