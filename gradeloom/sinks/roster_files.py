"""Writers for the files staff need before a quiz: invite lists and blank attendance sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.text import format_csv_line, safe_file_path
from gradeloom.operators.keys import PRACTICAL_KEY
from gradeloom.operators.ordering import concat_by_block, row_block_id
from gradeloom.operators.rosters import EMAIL_SEPARATOR
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sinks.text_files import write_text_files
from gradeloom.sources.layouts import build_layouts

# Text before and after each slot's emails in an invite file; ``%s`` is the slot's banner.
SLOT_HEADER = "\n\n------------------------\n%s\n\n------------------------\n"
SLOT_FOOTER = "\n\n"

# Maps each blank form column to the attendance column it is ingested as.
_FORM_COLUMNS = {
    "email": "email",
    "user_id": "user_id",
    "student_num": "student_num",
    "practical": "practical",
    "present": "present_raw",
    "time_out": "time_out_raw",
    "comments": "comments",
}


def write_invites(invites: DataFrame, root: str) -> None:
    """Write ``<root>/<course_id>/invites.txt`` from ``invite_blocks``, in slot order."""
    header = F.format_string(SLOT_HEADER, "banner")
    prefix = F.when(F.col("block") == 0, header).when(
        F.col("pieces") > 0, EMAIL_SEPARATOR
    )
    suffix = F.when(F.col("is_last"), SLOT_FOOTER)
    blocks = invites.select(
        F.format_string("%d/invites.txt", "course_id").alias("file"),
        F.array("slot_no", "block").alias("block"),
        F.concat_ws("", prefix, "text", suffix).alias("text"),
    )
    write_text_files(blocks, root)


def write_attendance_sheets(
    forms: DataFrame, root: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Write ``<root>/<course_id>/<practical>.csv`` with the headers expected at ingestion."""
    headers = build_layouts(policy)["attendance"].headers
    header = format_csv_line(
        *(F.lit(headers[column]) for column in _FORM_COLUMNS.values())
    )
    line = format_csv_line(*map(F.col, _FORM_COLUMNS))
    file = F.concat_ws("/", "course_id", safe_file_path(F.col("practical"), ".csv"))
    text = F.concat_ws("", F.when(F.col("block") == 0, header), "text")
    blocks = concat_by_block(
        forms, PRACTICAL_KEY, ["line_no"], row_block_id("line_no"), line
    )
    write_text_files(
        blocks.select(file.alias("file"), "block", text.alias("text")), root
    )
