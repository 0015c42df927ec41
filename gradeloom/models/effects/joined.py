"""Join-based solver that keeps item effects in a DataFrame, for any number of people and items.

People and their observations are partitioned into blocks, and items and their recent results into
shards. Neither is reshuffled. Each iteration shuffles only the effects that each block needs from
each shard and the gradients it returns, and the driver collects one row of step metrics.
"""

import math
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gradeloom.models.effects import shards
from gradeloom.models.effects.acceleration import AndersonAccelerator, has_converged
from gradeloom.models.effects.families import Family
from gradeloom.sizing import get_parallelism
from gradeloom.workspace import materialize, release

# Approximate number of observations per block, and of blocks processed sequentially per task.
LINKS_PER_BLOCK = 250_000
_BLOCKS_PER_TASK = 8

# Number of consecutive item ids per shard. Offsets within a shard must fit in a SMALLINT.
ITEMS_PER_SHARD = 2**15


def fit_by_joins(links: DataFrame, link_count: int, family: Family) -> DataFrame:
    """Fit the ``effect`` of each ``item_id``. The ids should form long contiguous ranges."""
    spark = links.sparkSession
    shard_size = ITEMS_PER_SHARD
    block_count = math.ceil(link_count / LINKS_PER_BLOCK)
    partition_count = min(
        block_count, max(get_parallelism(spark), block_count // _BLOCKS_PER_TASK)
    )
    cached_dfs = []

    def repartition_and_persist(df: DataFrame, key: str) -> DataFrame:
        # Caching preserves the partitioning, and lost partitions are rebuilt from materialized data.
        cached_dfs.append(
            df.repartition(partition_count, key).persist(StorageLevel.DISK_ONLY)
        )
        return cached_dfs[-1]

    def cogroup_by_key(left: DataFrame, right: DataFrame, key: str):
        # Re-alias the columns to avoid ambiguous references when ``left`` shares their lineage.
        return left.groupBy(key).cogroup(right.toDF(*right.columns).groupBy(key))

    packed_blocks = materialize(_pack_blocks(links, block_count))
    block_routes = packed_blocks.select("block", "item_ids").mapInArrow(
        partial(shards.list_routes, size=shard_size), shards.ROUTE_SCHEMA
    )
    try:
        blocks = repartition_and_persist(packed_blocks, "block")
        routes = repartition_and_persist(block_routes, "shard")
        blocks.count()
        routes.count()
        recent_states = spark.createDataFrame([], shards.STATE_SCHEMA).limit(0)
        accelerator, history, mixing_weights, iteration = (
            AndersonAccelerator(),
            [],
            {},
            0,
        )
        while True:
            effects = cogroup_by_key(routes, recent_states, "shard").applyInArrow(
                shards.make_effect_sender(mixing_weights), shards.EFFECT_SCHEMA
            )
            gradients = cogroup_by_key(
                effects.repartition(partition_count, "block"), blocks, "block"
            ).applyInArrow(
                shards.make_gradient_calculator(family, shard_size),
                shards.GRADIENT_SCHEMA,
            )
            updated_state = cogroup_by_key(
                gradients.repartition(partition_count, "shard"), recent_states, "shard"
            ).applyInArrow(
                shards.make_effect_updater(family, mixing_weights, iteration),
                shards.STATE_SCHEMA,
            )
            materialized_state = materialize(updated_state)
            state = repartition_and_persist(materialized_state, "shard")
            max_abs_step, max_abs_effect, *dot_products = _collect_sweep_metrics(
                state, accelerator.depth
            )
            if has_converged(max_abs_step, max_abs_effect):
                break
            mixing_weights = {
                iteration - lag: weight
                for lag, weight in enumerate(accelerator.weigh(dot_products))
            }
            history.insert(0, (state, materialized_state))
            while len(history) > len(mixing_weights):
                cached_df, materialized_df = history.pop()
                cached_df.unpersist()
                release(materialized_df)
            recent_states = reduce(
                DataFrame.unionByName, (cached_df for cached_df, _ in history)
            )
            iteration += 1
    finally:
        for cached_df in cached_dfs:
            cached_df.unpersist()
    release(packed_blocks, *(materialized_df for _, materialized_df in history))
    return materialized_state.select(
        "shard", F.posexplode("result").alias("place", "effect")
    ).select((F.col("shard") * shard_size + F.col("place")).alias("item_id"), "effect")


def _pack_blocks(links: DataFrame, block_count: int) -> DataFrame:
    """Range-partition people into evenly sized blocks by their lowest item id.

    This co-locates classmates, so each item is needed by fewer blocks.
    """
    return (
        links.withColumn(
            "first_item", F.min("item_id").over(Window.partitionBy("person"))
        )
        .repartitionByRange(block_count, "first_item", "person")
        .select(F.spark_partition_id().alias("block"), *links.columns)
        .mapInArrow(shards.pack_partition, shards.NUMBERED_BLOCK_SCHEMA)
    )


def _collect_sweep_metrics(state: DataFrame, depth: int) -> Row:
    """Collect an iteration's max absolute step and effect, and its dot products with recent steps."""
    dot_products = (F.sum(F.get("dots", n)) for n in range(depth))
    return state.agg(
        F.max("longest_step"), F.max("largest_effect"), *dot_products
    ).first()
