"""Mix data sources into a single training order using weights that vary over training.

A source's *schedule* gives its weight at evenly spaced points from the start of training (0) to the
end (1), linearly interpolated in between. The total area under the schedule determines the source's
token allocation, and the area up to a point its cumulative token demand. Each source's documents
are concatenated in random order and positioned where cumulative demand reaches their midpoint.
"""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.columns import let, pack_rows, unpack_rows
from gradeloom.operators.ordering import (
    add_running_aggregates,
    preceding_rows_window,
    running_sum,
)
from gradeloom.workspace import materialize

# Maximum file count for broadcasting the file offset table (two numbers per file).
MAX_BROADCAST_FILES = 5_000_000


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and the ``positions`` of a document's copies.

    ``schedules`` maps each ``source`` to a ``schedule``, an array of weights. The token budget is
    ``budget_share`` times the total size and is allocated by mean weight. Each target is capped at
    ``max_repeats`` times the source's size; the excess is redistributed by weight, or dropped if
    all sources are capped. Documents are never split, so a source misses its target by at most half
    a document. No document repeats until its whole source has been sampled. The plan is
    deterministic for the same ids and ``seed``.

    Null is treated as a regular source. Sources without a schedule are not sampled; if a source has
    several, the maximum is used. Null or negative weights and sizes are treated as 0, and documents
    of size 0 get no position. Duplicate rows are treated as separate documents. Other columns are
    preserved, but output columns overwrite existing columns of the same name.
    """
    packed = pack_rows(
        docs,
        source=_source_key(F.col(source_col)),
        size=F.greatest(F.col(size_col).cast("long"), F.lit(0)),
        draw=F.xxhash64(id_col, size_col, F.lit(seed)),
    )
    sizes = materialize(packed.drop("row"))
    sources = _allocate_targets(
        _compute_source_weights(sizes, schedules), budget_share, max_repeats
    )
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(max_repeats) - 1))
    midpoint = F.col("offset") + F.col("size") / 2
    token_offsets = F.filter(
        F.transform(epochs, lambda epoch: epoch * F.col("source_size") + midpoint),
        lambda offset: (F.col("size") > 0) & (offset <= F.col("target")),
    )
    positions = F.transform(
        token_offsets,
        lambda offset: _inverse_cumulative_demand(offset / F.col("target")),
    )
    planned = _add_source_offsets(packed, sizes, sources).withColumn(
        "positions", positions
    )
    return unpack_rows(planned, "source_size", "target", "positions")


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per planned document copy, range-partitioned and sorted by ``position``.

    When written, the output files are in training order. Ties are broken by hash.
    """
    copies = plan.withColumn("position", F.explode("positions")).drop("positions")
    return copies.orderBy("position", F.xxhash64(copies[0]))


def add_sequence_numbers(df: DataFrame) -> DataFrame:
    """Add ``sequence_no``, a zero-based row number ordered by Parquet file path and row index.

    Spark reads files in arbitrary order, so this recovers the order of a saved
    ``build_training_order`` result. The column is null for rows not read directly from Parquet.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        packed = pack_rows(df, file=metadata["file_path"], row_no=metadata["row_index"])
    except AnalysisException:
        return df.withColumn("sequence_no", F.lit(None).cast("long"))
    file_counts = materialize(
        packed.groupBy("file").count().withColumn("mix", F.lit(0))
    )
    file_offsets = add_running_aggregates(
        file_counts, ["mix"], ["file"], start=running_sum(F.col("count"))
    )
    file_offsets = file_offsets.select(F.xxhash64("file").alias("file"), "start")
    with_offsets = packed.withColumn("file", F.xxhash64("file")).join(
        (
            F.broadcast(file_offsets)
            if file_counts.count() <= MAX_BROADCAST_FILES
            else file_offsets
        ),
        "file",
    )
    sequence_no = F.col("start") + F.col("row_no")
    return unpack_rows(
        with_offsets.withColumn("sequence_no", sequence_no), "sequence_no"
    )


def _source_key(source: Column) -> Column:
    # Wrap in a struct for a null-safe join key: structs with null fields compare equal.
    return F.struct(source.alias("name"))


def _compute_source_weights(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, schedule, cumulative ``areas`` and mean ``weight``."""
    weights = F.transform(
        F.max("schedule"), lambda w: F.greatest(w.cast("double"), F.lit(0.0))
    )
    schedule = F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(
        weights
    )
    source_schedules = schedules.groupBy(
        _source_key(F.col("source")).alias("source")
    ).agg(schedule.alias("schedule"))
    n_steps = F.greatest(F.size("schedule") - 1, F.lit(0))
    trapezoids = F.zip_with(
        F.slice("schedule", 1, n_steps),
        F.slice("schedule", 2, n_steps),
        lambda a, b: (a + b) / 2,
    )
    areas = F.aggregate(
        trapezoids,
        F.array(F.lit(0.0)),
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area / n_steps),
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    )
    return materialize(
        totals.join(source_schedules, "source", "left")
        .withColumn("areas", areas)
        .withColumn("weight", F.zeroifnull(F.element_at("areas", -1)))
        .withColumn("mix", F.lit(0))
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` by water-filling: weight times a global scale factor, capped per source.

    Sources saturate in order of cap / weight. Treating any prefix of that order as saturated gives
    a lower bound on the scale factor, and the correct prefix gives the maximum.
    """
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = add_running_aggregates(
        sources.where(weight > 0),
        ["mix"],
        [cap / weight, "source"],
        full_size=running_sum(cap),
        full_weight=running_sum(weight),
    )
    remaining_budget = budget_share * (total_size or 0) - F.col("full_size")
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("full_weight"), weight)
    scale = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", F.least(cap, scale * weight).cast("double"))


def _add_source_offsets(
    docs: DataFrame, sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add the source's columns and ``offset``, the total size of its preceding documents.

    A source with n documents is hashed into about sqrt(n) blocks, which limits each window
    partition to about sqrt(n) rows.
    """
    block_keys = ["source", "block"]

    def assign_blocks(df: DataFrame) -> DataFrame:
        with_block_counts = df.join(sources.select("source", "blocks"), "source")
        return with_block_counts.withColumn("block", F.pmod("draw", "blocks")).drop(
            "blocks"
        )

    def sum_preceding_sizes(partition_cols: list[str], order_cols: list[str]) -> Column:
        return F.zeroifnull(
            F.sum("size").over(preceding_rows_window(partition_cols, order_cols))
        )

    block_offsets = (
        assign_blocks(sizes)
        .groupBy(block_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *block_keys,
            sum_preceding_sizes(["source"], ["block"]).alias("block_offset"),
        )
        .join(sources, "source")
    )
    return (
        assign_blocks(docs)
        .withColumn("offset", sum_preceding_sizes(block_keys, ["draw", "size"]))
        .join(block_offsets, block_keys)
        .withColumn("offset", F.col("block_offset") + F.col("offset"))
    )


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the position at which a source's cumulative demand is ``fraction`` of its target."""
    areas = F.col("areas")
    schedule = F.col("schedule")
    target_area = fraction * F.col("weight")
    n_steps = F.size(schedule) - 1

    def solve_position(step: Column) -> Column:
        start_weight = F.get(schedule, step)
        remaining_area = (target_area - F.get(areas, step)) * n_steps
        slope = F.get(schedule, step + 1) - start_weight
        weight_at_position = F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
            )
        )
        return F.least(
            (step + 2 * remaining_area / (start_weight + weight_at_position)) / n_steps,
            F.lit(1.0),
        )

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_position
    )
