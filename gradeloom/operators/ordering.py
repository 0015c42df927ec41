"""Skew-safe running aggregates and ordered concatenation.

A window or ``collect_list`` processes each group in one task, and one course can hold a large share
of all rows. These operators split such a group into blocks of consecutive rows, process the blocks
in parallel, and combine only one summary row per block at the group level.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradeloom.sizing import find_skewed_keys, has_skewed_keys, get_shuffle_partitions
from gradeloom.workspace import materialize

# Number of file rows concatenated into one text block.
ROWS_PER_BLOCK = 20_000

SortOrder = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a ``combine`` function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum over preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def preceding_rows_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    """Return a window over all rows in the group that precede the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregating the preceding rows in each group.

    Only groups estimated to be too large for one window are split into blocks; results are exact
    either way. ``rows`` is read more than once, so materialize it if it is expensive to compute.
    Keys must not be null.
    """
    if not has_skewed_keys(rows, keys):
        return _add_running_aggregates_by_window(rows, keys, order_by, measures)
    skewed_keys = materialize(find_skewed_keys(rows, keys))
    unskewed_rows = rows.join(skewed_keys, list(keys), "left_anti").select(rows.columns)
    skewed_rows = rows.join(skewed_keys, list(keys), "left_semi")
    return _add_running_aggregates_by_window(
        unskewed_rows, keys, order_by, measures
    ).unionByName(
        _add_running_aggregates_by_block(skewed_rows, keys, order_by, measures)
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add a column ``name`` with the zero-based row number within each group."""
    return add_running_aggregates(rows, keys, order_by, **{name: running_sum(F.lit(1))})


def row_block_id(position_col: str) -> Column:
    """Compute a block id from ``position_col``, the row's position in its file."""
    return F.floor(F.col(position_col) / ROWS_PER_BLOCK)


def concat_ordered(text: Column, order_by: SortOrder, separator: str = "") -> Column:
    """Return an aggregate that concatenates non-null ``text`` in order, for bounded-size groups."""
    ordered = F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))
    return F.array_join(ordered["text"], separator)


def concat_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    block: Column,
    text: Column,
    separator: str = "",
) -> DataFrame:
    """Concatenate the non-null values of ``text`` in order within each block.

    ``block`` must be non-decreasing in the sort order. Returns the keys, ``block``, the block's
    ``text``, its row count (``entries``), its non-null value count (``pieces``), and the minimum
    of the leading sort column (``first``).
    """
    return (
        rows.withColumns({"block": block, "text": text})
        .groupBy(*keys, "block")
        .agg(
            concat_ordered(F.col("text"), order_by, separator).alias("text"),
            F.count("*").alias("entries"),
            F.count("text").alias("pieces"),
            F.min(order_by[0]).alias("first"),
        )
    )


def concat_by_group(
    blocks: DataFrame, keys: Sequence[str], separator: str = ""
) -> DataFrame:
    """Concatenate the output of ``concat_by_block`` into one row per group."""
    text = F.when(F.col("pieces") > 0, F.col("text"))
    return blocks.groupBy(*keys).agg(
        concat_ordered(text, ["block"], separator).alias("text"),
        F.sum("entries").alias("entries"),
        F.sum("pieces").alias("pieces"),
    )


def _add_running_aggregates_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = preceding_rows_window(keys, order_by)
    null_value = F.lit(None)
    return rows.withColumns(
        {
            name: combine(null_value, aggregate(value).over(window))
            for name, (value, aggregate, combine) in measures.items()
        }
    )


def _add_running_aggregates_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order_by)
    block_rows = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    block_key = [*keys, "block"]
    preceding_blocks = preceding_rows_window(keys, ["block"])
    total_exprs = []
    offset_exprs = []
    combined_exprs = {}
    for name, (value, aggregate, combine) in measures.items():
        total_exprs.append(aggregate(value).alias(name))
        offset_exprs.append(
            aggregate(F.col(name)).over(preceding_blocks).alias(f"carried_{name}")
        )
        combined_exprs[name] = combine(F.col(f"carried_{name}"), F.col(name))
    offsets = (
        block_rows.groupBy(block_key)
        .agg(*total_exprs)
        .select(*block_key, *offset_exprs)
    )
    return (
        _add_running_aggregates_by_window(
            block_rows.repartitionById(num_partitions, "block"),
            block_key,
            order_by,
            measures,
        )
        .join(offsets, block_key)
        .withColumns(combined_exprs)
        .select(*rows.columns, *measures)
    )
