"""Pairwise comparison within groups of any size, and clustering into connected components.

Each group is hash-partitioned into *blocks* of bounded weight, and a *tile* is a pair of blocks. A
task compares one tile at a time and emits only a spanning forest of its edges, so neither a full
group nor its list of pairs is ever materialized.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.operators.graphs import connected_components
from gradeloom.operators.joins import join_aggregated
from gradeloom.sizing import estimate_input_bytes, get_shuffle_partitions

EDGE_SCHEMA = "node BIGINT, parent BIGINT"

# Union-find sizing: stored edge bytes per task, and edges processed per batch.
EDGE_BYTES_PER_TASK = 16 * 2**20
_EDGES_PER_STEP = 2_000_000


def assign_tiles(members: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Replicate each member once for every ``tile`` it is assigned to.

    ``members`` must have the grouping ``keys``, an ``id``, a ``weight`` and a ``settled`` flag.
    Any two members of a group share a tile, unless both are ``settled``. Each block's total weight
    is roughly ``capacity``. ``side`` distinguishes the two blocks of a tile. In a group with no
    ``settled`` members, ``home`` is true in exactly one tile per block.
    """
    settled = F.col("settled")
    block = F.col("block")
    partner = F.col("partner")
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.least("weight", F.lit(capacity))).otherwise(0)
        return F.ceil(F.sum(weight) / capacity)

    group_stats = (
        members.groupBy(*keys)
        .agg(
            count_blocks(~settled).alias("open_blocks"),
            count_blocks(settled).alias("settled_blocks"),
            F.count("*").alias("members"),
        )
        .where((open_blocks > 0) & (F.col("members") > 1))
    )
    id_hash = F.xxhash64("id")
    n_blocks = open_blocks + settled_blocks
    settled_block_id = F.when(settled, open_blocks + F.pmod(id_hash, settled_blocks))
    partner_blocks = F.sequence(
        F.lit(0), F.when(settled, open_blocks).otherwise(n_blocks) - 1
    )
    return (
        join_aggregated(members, group_stats, keys)
        .withColumn("block", settled_block_id.otherwise(F.pmod(id_hash, open_blocks)))
        .withColumn("partner", F.explode(partner_blocks))
        .where((partner != block) | (n_blocks == 1))
        .select(
            *members.columns,
            F.concat_ws(
                "/", *keys, F.least(block, partner), F.greatest(block, partner)
            ).alias("tile"),
            (block <= partner).alias("side"),
            (partner == (block + 1) % n_blocks).alias("home"),
        )
    )


def partition_by_tile(assignments: DataFrame, contents: DataFrame) -> DataFrame:
    """Join tile assignments to their contents on ``id``, then partition and sort by tile."""
    n_tasks = get_shuffle_partitions(assignments.sparkSession)
    return (
        assignments.join(contents, "id")
        .repartition(n_tasks, "tile")
        .sortWithinPartitions("tile")
    )


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the batches of a ``partition_by_tile`` partition into one batch per tile."""

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch["tile"]), 0
            for tile, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield tile, batch[start:end]
                start = end

    for _, tile_slices in groupby(iter_slices(), itemgetter(0)):
        first, *rest = (batch_slice for _, batch_slice in tile_slices)
        yield pa.concat_batches([first, *rest]) if rest else first


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``rows`` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def union_find(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union the given pairs over ``size`` items and return the smallest member of each item's set.

    Each pass applies all unions in one vectorized step, followed by full path compression.
    """
    parents = np.arange(size)
    while len(one):
        np.minimum.at(parents, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        one, other = parents[one], parents[other]
        unmerged = one != other
        one, other = one[unmerged], other[unmerged]
    return parents


def spanning_forest(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Return ``EDGE_SCHEMA`` edges from each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    roots = ids[union_find(len(ids), endpoints[: len(one)], endpoints[len(one) :])]
    return pa.record_batch({"node": ids[roots < ids], "parent": roots[roots < ids]})


def unite(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``parent``, the smallest id in its connected component.

    Expects materialized ``EDGE_SCHEMA`` edges. Each task first compresses paths in its partition
    with union-find. Components that span partitions are then resolved with joins.
    """
    n_tasks = math.ceil(estimate_input_bytes(edges) / EDGE_BYTES_PER_TASK)
    coalesced_edges = edges.select("node", "parent").coalesce(
        min(max(n_tasks, 1), 2**31 - 1)
    )
    return connected_components(
        coalesced_edges.mapInArrow(_compress_paths, EDGE_SCHEMA)
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGES_PER_STEP):
        yield spanning_forest(edges["node"].to_numpy(), edges["parent"].to_numpy())
