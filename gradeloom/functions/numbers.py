"""Numeric parsing, formatting and score-to-points arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grades that differ by at most this amount are considered equal.
GRADE_TOLERANCE = 1e-9

_NUMBER = r"-?[0-9]{1,9}(?:\.[0-9]{1,9})?"
_PLAIN_NUMBER = rf"\A *{_NUMBER} *\z"
_PERCENT = rf"\A *{_NUMBER} *+%? *\z"
_DECIMAL = r"\A *[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)? *\z"
_WHOLE_NUMBER = r"\A[0-9]{1,18}\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_points(text: Column) -> Column:
    """Parse a gradebook cell as a double, returning null for entries such as ``EX`` or ``7,5``."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal of any length as a double, accepting spreadsheets' scientific notation."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a string consisting solely of 1 to 18 digits as a bigint."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def parse_percent(text: Column, mode: str = "decimal") -> Column:
    """Parse a score such as ``87.5%`` as an exact decimal percentage.

    Percentages stay decimal until the final division, so totals do not depend on summation order.
    The ``digits`` mode strips all non-digit characters, including the decimal point and sign.
    """
    if mode == "digits":
        return parse_whole_number(F.regexp_replace(text, "[^0-9]", "")).cast(
            "decimal(18, 0)"
        )
    return F.when(
        text.rlike(_PERCENT), F.substring_index(text, "%", 1).try_cast("decimal(18, 9)")
    )


def percent_to_fraction(percent: Column, num_problems: Column | int = 1) -> Column:
    """Convert a percentage, or a sum of ``num_problems`` of them, to a fraction of full marks."""
    return F.try_divide(percent.cast("double"), F.lit(num_problems * 100))


def clipped_ratio(score: Column, max_score: Column) -> Column:
    """Return ``score / max_score`` clipped to [0, 1].

    If ``max_score`` is 0, return 1 for a positive score, 0 for a negative score and null for 0.
    """
    return (
        F.when(
            F.isnull(finite_or_null(score)) | F.isnull(finite_or_null(max_score)), None
        )
        .when(max_score != 0, clip_unit(F.try_divide(score, max_score)))
        .when(score > 0, 1.0)
        .when(score < 0, 0.0)
    )


def clip_unit(value: Column) -> Column:
    """Clip a double to [0, 1], preserving nulls, which ``least`` and ``greatest`` would skip."""
    return F.when(value <= 0, 0.0).when(value > 1, 1.0).otherwise(value)


def clip_magnitude(value: Column, limit: float) -> Column:
    """Clip a non-null double to ``[-limit, limit]``."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def is_same_grade(left: Column, right: Column) -> Column:
    """Return whether two grades are equal within tolerance, or null if either is null."""
    return F.abs(left - right) <= GRADE_TOLERANCE


def is_higher_grade(left: Column, right: Column) -> Column:
    """Return whether ``left`` exceeds ``right`` beyond tolerance, or null if either is null."""
    return left - right > GRADE_TOLERANCE


def format_plain_decimal(value: Column) -> Column:
    """Format a double as a string that round-trips exactly, without scientific notation."""
    text = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    point = F.lit(".")
    digits = F.regexp_replace(text, r"\A-|\.|0?E.*", "")
    point_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    small_text = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), point_pos + 1), "0")
    large_text = F.concat(
        sign, F.left(padded, point_pos), point, F.substr(padded, point_pos + 1)
    )
    return (
        F.when(~text.contains("E"), text)
        .when(point_pos <= 0, small_text)
        .otherwise(large_text)
    )


def format_student_number(value: Column) -> Column:
    """Convert a student number that a spreadsheet coerced to a double back to a digit string."""
    return F.when(value < 2.0**63, F.rint(value).try_cast("bigint").cast("string"))
