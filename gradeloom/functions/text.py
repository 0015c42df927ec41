"""Functions for extracting codes and marks from free text and formatting text for file output."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.functions.columns import first_match, literal_at
from gradeloom.policy import Policy

_PRESENT_MARK = r"(?i)\A(?:y|true\z|1(?:\.0+)?\z)"
_QUIZ_FILE_NAME = r"\A[0-9]{1,2}\.[0-9]{1,2}\."
_ASSIGNMENT_ID = r"\(([0-9]{6})\)"
_UNSAFE_IN_FILE_NAME = r"[/:\\\x00-\x1f]"

# The name limit on common file systems, and a segment length that leaves room for an extension.
_MAX_FILE_NAME_BYTES = 255
_SEGMENT_CHARACTERS = 60


def split_part(text: Column, separator: str, position: int) -> Column:
    """Split ``text`` and return the part at the 1-based ``position``, which must exist."""
    prefix = F.substring_index(text, separator, position)
    return prefix if position == 1 else F.substring_index(prefix, separator, -1)


def quiz_file_name(path: Column) -> Column:
    """Return the path's basename if it matches ``<day>.<hour>.<version>...``, else null."""
    name = F.substring_index(path, "/", -1)
    return F.when(name.rlike(_QUIZ_FILE_NAME), name)


def quiz_version(path: Column) -> Column:
    """Extract the version from a quiz file name."""
    return split_part(quiz_file_name(path), ".", 3)


def slot_name(day: Column, hour: Column) -> Column:
    """Build the ``<day>.<hour>`` name shared by sections that meet at the same time."""
    return F.concat(day.cast("string"), F.lit("."), hour.cast("string"))


def assigned_version(student_number: Column, policy: Policy) -> Column:
    """Return the assigned quiz version, based on the last digit of the student number."""
    last_digit = F.pmod(student_number, 10)
    versions = policy.version_digits.items()
    return first_match(
        (last_digit.isin(list(digits)), version) for version, digits in versions
    )


def is_present(mark: Column) -> Column:
    """Return whether a hand-entered attendance mark is ``y...``, ``true`` or ``1``. Never null."""
    return mark.rlike(_PRESENT_MARK).eqNullSafe(True)


def question_number(title: Column, policy: Policy) -> Column:
    """Return the index of the first ``policy.questions`` name found in a title, ignoring case."""
    names = enumerate(policy.questions)
    return first_match(
        (title.rlike(_case_insensitive_pattern(name)), index) for index, name in names
    )


def question_name(index: Column, policy: Policy) -> Column:
    """Return the name of the standard question at ``index``."""
    return literal_at(policy.questions, index)


def remove_question_names(title: Column, policy: Policy) -> Column:
    """Replace each standard question name in a title with a space."""
    return F.regexp_replace(
        title, "|".join(map(_case_insensitive_pattern, policy.questions)), " "
    )


def practical_code(sections: Column, policy: Policy) -> Column:
    """Extract the first practical code, such as ``PRA0102``, from a gradebook section list."""
    return _extract_first_group(sections, policy.practical_pattern)


def assignment_id(header: Column) -> Column:
    """Extract the first parenthesized six-digit id from a gradebook header, or null if absent."""
    return _extract_first_group(header, _ASSIGNMENT_ID)


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces from an email address and lowercase its ASCII letters."""
    return F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)


def format_csv_line(*fields: Column) -> Column:
    """Format string fields as a newline-terminated CSV line. Nulls become empty fields."""
    empty = F.lit("")
    quote = F.lit('"')
    escaped_quote = F.lit('""')

    def escape_field(field: Column) -> Column:
        quoted = F.concat(quote, F.replace(field, quote, escaped_quote), quote)
        return F.when(field.rlike(r'[",\r\n]'), quoted).otherwise(
            F.coalesce(field, empty)
        )

    return F.concat(F.concat_ws(",", *map(escape_field, fields)), F.lit("\n"))


def safe_file_path(name: Column, extension: str) -> Column:
    """Build a file path from an untrusted name, sanitized to prevent path traversal.

    A name that exceeds the file name limit is split across nested folders rather than truncated.
    """
    cleaned = F.regexp_replace(name, _UNSAFE_IN_FILE_NAME, "_")
    segments = F.regexp_extract_all(
        cleaned, F.lit(f"(?s).{{1,{_SEGMENT_CHARACTERS}}}"), 0
    )
    fits = F.octet_length(cleaned) + len(extension.encode()) <= _MAX_FILE_NAME_BYTES
    return F.concat(
        F.when(fits, cleaned).otherwise(F.array_join(segments, "/")), F.lit(extension)
    )


def _case_insensitive_pattern(name: str) -> str:
    return rf"(?i)\Q{name}\E"


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
