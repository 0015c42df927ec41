"""Helpers for building columns from Python collections and handling three-valued logic."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none matches."""
    first, *rest = cases
    case_expr = F.when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr


def literal_at(values: Iterable, index: Column) -> Column:
    """Return the literal at the 0-based ``index``, or null if it is out of bounds."""
    return F.get(F.lit(list(values)), index.cast("int"))


def index_of(value: Column, values: Column) -> Column:
    """Return the 0-based index of a value's first occurrence in an array, or -1 if absent."""
    return F.array_position(values, value).cast("int") - 1


def is_false_or_null(condition: Column) -> Column:
    """Return whether a condition is false or null."""
    return ~condition.eqNullSafe(True)
