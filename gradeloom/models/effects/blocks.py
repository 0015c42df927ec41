"""Executor-side operations on blocks, each holding all observations for a subset of people."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

from gradeloom.models.effects.families import Family

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``person`` and ``item`` are block-local indices; ``item_ids`` maps item indices to global ids.
BLOCK_SCHEMA = """item_ids ARRAY<BIGINT>, item ARRAY<INT>, person ARRAY<INT>,
    trials ARRAY<DOUBLE>, outcome ARRAY<DOUBLE>"""

GRADIENT_SCHEMA = "item_id BIGINT, pull DOUBLE, weight DOUBLE"

# Convergence tolerance for a person's Newton step, relative to the magnitude of the terms it is
# computed from. Convergence takes only a few steps.
_TOLERANCE = 1e-12
_MAX_STEPS = 50


def pack_block(links: pa.Table) -> pa.Table:
    """Pack a block's observations into a single row of arrays."""
    items = links["item_id"].combine_chunks().dictionary_encode()
    columns = {
        "item_ids": items.dictionary,
        "item": items.indices,
        "person": links["person"].combine_chunks().dictionary_encode().indices,
        "trials": links["trials"].cast(pa.float64()),
        "outcome": links["outcome"].cast(pa.float64()),
    }
    return pa.table({name: [values.to_numpy()] for name, values in columns.items()})


def compute_item_gradients(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, family: Family
) -> Iterator[pa.RecordBatch]:
    """Run ``compute_block_gradients`` on each block, using the broadcast item ids and effects."""
    ids, effects = shared.value
    for block in (block for batch in batches for block in zip(*batch.columns)):
        item_ids, *links = (cell.values.to_numpy() for cell in block)
        gradient, weight = compute_block_gradients(
            effects[np.searchsorted(ids, item_ids)], *links, family
        )
        yield pa.record_batch({"item_id": item_ids, "pull": gradient, "weight": weight})


def compute_block_gradients(
    effects: np.ndarray,
    item_idx: np.ndarray,
    person_idx: np.ndarray,
    trials: np.ndarray,
    outcome: np.ndarray,
    family: Family,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a block's person effects with item ``effects`` fixed; return item gradients and weights.

    An item's gradient (the ``pull`` column) is its observed minus expected outcome. Its ``weight``
    is the curvature: how fast that residual falls as the item effect rises and people are refitted.
    """
    item_effect = effects[item_idx]
    person_effect = np.zeros(person_idx.max() + 1)
    for _ in range(_MAX_STEPS):
        mean = family.mean(person_effect[person_idx] + item_effect, np.exp)
        residual = outcome - trials * mean
        weight = trials * family.variance(mean)
        hessian = np.bincount(person_idx, weight) + 1
        step = (np.bincount(person_idx, residual) - person_effect) / hessian
        scale = (
            np.bincount(person_idx, np.abs(outcome) + weight * np.abs(item_effect))
            / hessian
        )
        if (np.abs(step) <= _TOLERANCE * (1 + scale + np.abs(person_effect))).all():
            break
        person_effect += np.clip(step, -family.max_step, family.max_step)
    else:
        raise RuntimeError(
            f"a person's effect did not settle within {_MAX_STEPS} steps"
        )
    adjusted_weight = weight * (1 - weight / hessian[person_idx])
    return np.bincount(item_idx, residual), np.bincount(item_idx, adjusted_weight)
