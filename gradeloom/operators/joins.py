"""Joins that preserve parallelism when join keys are skewed.

Spark splits a skewed partition only when both sides of the join come directly from a shuffle. A
side that was just aggregated by the join key is already partitioned and is not shuffled again, so
a plain join of rows to their own aggregate would send a hot key to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.sizing import has_skewed_keys

# Coalescing to this many partitions merges none, but clears the plan's known output partitioning.
_ALL_PARTITIONS = 2**31 - 1


def join_aggregated(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a table aggregated by ``keys``."""
    return rows.join(summary.coalesce(_ALL_PARTITIONS), list(keys), how)


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in ``others``. Both sides may have duplicate keys."""
    return join_aggregated(rows, others.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``others``. Both sides may have duplicate keys."""
    # Spark would push an anti join below an aggregate producing ``rows`` and join its whole input.
    other_keys = others.select(*keys).distinct().withColumn("matched", F.lit(True))
    return (
        join_aggregated(rows, other_keys, keys, "left")
        .where(F.isnull("matched"))
        .drop("matched")
    )


def skew_safe_left_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``others``, which may have skewed keys.

    Spark never splits the right side of a left join. If that side is skewed, use an inner join
    instead and union the result with the unmatched rows.
    """
    if not has_skewed_keys(others, keys):
        return rows.join(others, list(keys), "left")
    unmatched = anti_join(rows, others, keys)
    return rows.join(others, list(keys)).unionByName(
        unmatched, allowMissingColumns=True
    )


def null_safe_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"other_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(others.withColumnsRenamed(key_aliases), join_conditions).drop(
        *key_aliases.values()
    )
