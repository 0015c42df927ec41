"""Grade reconciliation and assessment analytics on Apache Spark."""

from gradeloom.policy import Policy
from gradeloom.sinks.stored_table import read_table
from gradeloom.sources.tables import CourseTables

__all__ = ["CourseTables", "Policy", "read_table"]
