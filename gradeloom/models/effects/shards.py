"""Arrow functions that exchange effects and gradients between item shards and person blocks.

Each message between a shard and a block is a single row of arrays, ordered by item id.
"""

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from gradeloom.models.effects.blocks import (
    BLOCK_SCHEMA,
    pack_block,
    compute_block_gradients,
)
from gradeloom.models.effects.families import Family

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBERED_BLOCK_SCHEMA = f"block INT, {BLOCK_SCHEMA}"
ROUTE_SCHEMA = "block INT, shard BIGINT, places ARRAY<SMALLINT>"
EFFECT_SCHEMA = "block INT, shard BIGINT, effects ARRAY<DOUBLE>"

# Weights only scale the steps, so their precision does not affect the converged solution.
GRADIENT_SCHEMA = f"{ROUTE_SCHEMA}, pull ARRAY<DOUBLE>, weight ARRAY<FLOAT>"

STATE_SCHEMA = """shard BIGINT, sweep BIGINT, step ARRAY<DOUBLE>, result ARRAY<DOUBLE>,
    longest_step DOUBLE, largest_effect DOUBLE, dots ARRAY<DOUBLE>"""

CogroupFn = Callable[[pa.Table, pa.Table], pa.Table]


def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's observations into one block, with ``item_ids`` in ascending order."""
    if non_empty_batches := [batch for batch in batches if batch.num_rows]:
        links = pa.Table.from_batches(non_empty_batches).sort_by("item_id")
        yield from pack_block(links).add_column(
            0, "block", links["block"][:1]
        ).to_batches()


def list_routes(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets (``places``) that each block needs from each shard of ``size`` items."""
    for batch in batches:
        for block, item_ids in zip(batch["block"], batch["item_ids"]):
            yield from _group_by_shard(
                block, item_ids.values.to_numpy(), size
            ).to_batches()


def make_effect_sender(mixing_weights: Mapping[int, float]) -> CogroupFn:
    """Build a function that routes a shard's effects, a weighted sum of recent results, to blocks."""

    def send_effects(routes: pa.Table, recent_states: pa.Table) -> pa.Table:
        item_offsets = _flatten_column(routes, "places")
        effects = _blend_results(
            recent_states, mixing_weights, int(item_offsets.max()) + 1
        )[item_offsets]
        end_offsets = np.cumsum(pc.list_value_length(routes["places"]).to_numpy())
        return routes.drop_columns("places").append_column(
            "effects", _to_list_array(effects, end_offsets)
        )

    return send_effects


def make_gradient_calculator(family: Family, size: int) -> CogroupFn:
    """Build a function that fits a block's people given the item effects and returns gradients."""

    def compute_gradients(effects: pa.Table, block: pa.Table) -> pa.Table:
        links = (
            _flatten_column(block, name)
            for name in ("item", "person", "trials", "outcome")
        )
        gradient, weight = compute_block_gradients(
            _flatten_column(effects.sort_by("shard"), "effects"), *links, family
        )
        item_sums = {"pull": gradient, "weight": weight.astype(np.float32)}
        return _group_by_shard(
            block["block"][0], _flatten_column(block, "item_ids"), size, **item_sums
        )

    return compute_gradients


def make_effect_updater(
    family: Family, mixing_weights: Mapping[int, float], iteration: int
) -> CogroupFn:
    """Build a function that updates a shard's effects from gradients and computes step metrics."""

    def update_effects(gradients: pa.Table, recent_states: pa.Table) -> pa.Table:
        gradients = gradients.sort_by("block")
        item_offsets = _flatten_column(gradients, "places")
        gradient, weight = (
            np.bincount(item_offsets, _flatten_column(gradients, name))
            for name in ("pull", "weight")
        )
        effects = _blend_results(recent_states, mixing_weights, len(gradient))
        step = np.clip(
            (gradient - effects) / (weight + 1), -family.max_step, family.max_step
        )
        previous_steps = recent_states.sort_by([("sweep", "descending")])["step"]
        state = {
            "shard": gradients["shard"][0].as_py(),
            "sweep": iteration,
            "step": step,
            "result": effects + step,
            "longest_step": np.abs(step).max(),
            "largest_effect": np.abs(effects + step).max(),
            "dots": [
                step @ step,
                *(step @ previous.values.to_numpy() for previous in previous_steps),
            ],
        }
        return pa.table({name: [value] for name, value in state.items()})

    return update_effects


def _blend_results(
    recent_states: pa.Table, mixing_weights: Mapping[int, float], item_count: int
) -> np.ndarray:
    results = dict(zip(recent_states["sweep"].to_pylist(), recent_states["result"]))
    weighted_results = (
        weight * results[iteration].values.to_numpy()
        for iteration, weight in mixing_weights.items()
    )
    return sum(weighted_results, np.zeros(item_count))


def _group_by_shard(
    block: pa.Scalar, item_ids: np.ndarray, size: int, **values: np.ndarray
) -> pa.Table:
    """Group ascending ``item_ids`` into one row per shard, with their offsets and ``values``."""
    shards, counts = np.unique(item_ids // size, return_counts=True)
    arrays = {"places": (item_ids % size).astype(np.int16)} | values
    list_columns = {
        name: _to_list_array(array, np.cumsum(counts)) for name, array in arrays.items()
    }
    return pa.table(
        {"block": pa.repeat(block, len(shards)), "shard": shards} | list_columns
    )


def _to_list_array(values: np.ndarray, end_offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), values)


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
