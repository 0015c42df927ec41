"""Solver that broadcasts the item effects each sweep, so observations are shuffled only once."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.models.effects.acceleration import AndersonAccelerator, has_converged
from gradeloom.models.effects.blocks import (
    BLOCK_SCHEMA,
    GRADIENT_SCHEMA,
    pack_block,
    compute_item_gradients,
)
from gradeloom.models.effects.families import Family
from gradeloom.workspace import materialize

# Target number of observations per block. Skew is bounded, as a person has at most one per item.
LINKS_PER_BLOCK = 50_000


def fit_by_broadcast(
    links: DataFrame, items: DataFrame, link_count: int, family: Family
) -> DataFrame:
    """Fit an ``effect`` per ``item_id``. Callers must ensure ``items`` fits in a broadcast."""
    block_id = F.pmod(F.xxhash64("person"), math.ceil(link_count / LINKS_PER_BLOCK))
    blocks = materialize(
        links.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(pack_block, BLOCK_SCHEMA)
    )
    ids = np.sort(items.toArrow()["item_id"])
    effects = np.zeros(len(ids))
    accelerator, steps, iterates = AndersonAccelerator(), [], []
    while True:
        gradient, weight = _sum_gradients(blocks, ids, effects, family)
        step = np.clip(
            (gradient - effects) / (weight + 1), -family.max_step, family.max_step
        )
        updated = effects + step
        if has_converged(np.abs(step).max(), np.abs(updated).max()):
            return links.sparkSession.createDataFrame(
                pa.table({"item_id": ids, "effect": updated})
            )
        steps, iterates = [step, *steps][: accelerator.depth], [updated, *iterates][
            : accelerator.depth
        ]
        coefficients = accelerator.weigh([step @ other for other in steps])
        effects = sum(coef * iterate for coef, iterate in zip(coefficients, iterates))


def _sum_gradients(
    blocks: DataFrame, ids: np.ndarray, effects: np.ndarray, family: Family
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the output of ``compute_item_gradients`` over all blocks, in the order of ``ids``."""
    broadcast = blocks.sparkSession.sparkContext.broadcast((ids, effects))
    try:
        sums = (
            blocks.mapInArrow(
                partial(compute_item_gradients, shared=broadcast, family=family),
                GRADIENT_SCHEMA,
            )
            .groupBy("item_id")
            .agg(F.sum("pull").alias("pull"), F.sum("weight").alias("weight"))
            .toArrow()
            .sort_by("item_id")
        )
    finally:
        broadcast.destroy()
    return sums["pull"].to_numpy(), sums["weight"].to_numpy()
