"""Near-duplicate embedding clustering using binary quantization and exact verification.

1. Deduplicate identical vectors, keeping one representative and its copy count.
2. Store each vector with its binary code and correction factor.
3. Bucket each ``family`` (vectors with the same label and dimensionality) by random-hyperplane LSH,
   with enough bands to bound the false negative rate. Larger families justify more hyperplanes, so
   the total work is only slightly superlinear in the number of vectors.
4. Estimate similarities within each bucket from the codes. Compute a pair's exact similarity unless
   its estimate is too far below the threshold to be explained by quantization error.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.batches import to_list_array
from gradeloom.llm.binary_codes import Quantizer, l2_normalize
from gradeloom.llm.linking import (
    iter_tiles,
    partition_by_tile,
    coalesce_batches,
    assign_tiles,
    union_find,
    unite,
)
from gradeloom.operators.joins import join_aggregated
from gradeloom.workspace import materialize_with_cleanup, materialize, release

# Approximate number of vectors in each block of a tile.
BLOCK_VECTORS = 2048

# Approximate cost of shuffling a vector to one more bucket, in units of pairwise estimates.
BAND_COST = 1000

_ENCODED_SCHEMA = """id BIGINT, family BIGINT, copies BIGINT, band_bits INT, vector {},
    code BINARY, factor FLOAT, keys ARRAY<BIGINT>"""
_LINK_SCHEMA = "node BIGINT, parent BIGINT, links BIGINT"
_MAX_BAND_BITS = 32
_VALUES_PER_STEP = 2**21
_ROWS_PER_BATCH = 10_000

# Allow for rounding error, since estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CosineSettings:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        threshold: Minimum cosine similarity for a link, strictly between 0 and 1.
        confidence: Standard errors by which an estimate must miss the threshold to prune a pair.
        miss_rate: Maximum probability that a pair at the threshold shares no LSH bucket.
        seed: Random seed for the rotation and the hyperplanes.
    """

    threshold: float = 0.93
    confidence: float = 6.0
    miss_rate: float = 1e-4
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    settings: CosineSettings = CosineSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same dimensionality and label (ignored without ``label_col``) are linked if
    their double-precision cosine similarity is at least the threshold. ``n_links`` is the number of
    direct neighbours. ``component_id`` is the smallest id in the connected component, and only that
    id is marked ``kept``.

    A row has no links if its label or id is null, or if its vector is null, empty, all zeros, or
    contains a null or non-finite value. Duplicate rows count as one vector and get identical
    results. If an id has conflicting vectors, the greatest is used. Other columns are ignored.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    links_df = materialize_with_cleanup(
        embeddings.sparkSession, partial(_link_vectors, rows, settings)
    )
    component_id = F.coalesce("parent", "node", "id")
    return rows.join(links_df, "id", "left").select(
        F.col("id").alias(id_col),
        F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("id", component_id).alias("kept"),
    )


def _link_vectors(rows: DataFrame, settings: CosineSettings) -> DataFrame:
    """Map each valid ``id`` to its representative ``node``, copy count, degree and component."""
    valid_df = materialize(
        rows.where(_is_valid_vector(F.col("vector")))
        .dropna()
        .groupBy("id")
        .agg(F.max(F.struct("label", "vector")).alias("its"))
        .select("id", "its.*")
        .withColumn(
            "digest", F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
        )
    )
    deduped_df = materialize(
        valid_df.groupBy("label", "digest").agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    members_df = materialize(
        valid_df.join(deduped_df, ["label", "digest"]).select("id", "node", "copies")
    )
    index_df = materialize(_encode(deduped_df, settings))
    links_df = materialize(_compare(index_df, settings))
    release(valid_df, deduped_df, index_df)
    components_df = unite(links_df.where(F.col("parent") < F.col("node")))
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    return join_aggregated(
        members_df, degrees_df.join(components_df, "node", "left"), ["node"], "left"
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _cheapest_banding(vectors: Column, settings: CosineSettings) -> Column:
    """Choose the cheapest ``band_bits`` and ``bands`` that meet the miss rate for a family size."""
    collision_prob = 1 - math.acos(settings.threshold) / math.pi

    def build_candidate(bits: int) -> Column:
        bands = (
            math.ceil(math.log(settings.miss_rate, 1 - collision_prob**bits))
            if bits
            else 1
        )
        cost = bands * (BAND_COST + vectors / 2.0**bits)
        return F.struct(
            cost.alias("cost"),
            F.lit(bits).alias("band_bits"),
            F.lit(bands).cast("long").alias("bands"),
        )

    return F.least(*map(build_candidate, range(_MAX_BAND_BITS + 1)))


def _encode(deduped_df: DataFrame, settings: CosineSettings) -> DataFrame:
    vectors_df = deduped_df.withColumn("dimensions", F.size("vector"))
    banding_df = vectors_df.groupBy("label", "dimensions").agg(
        F.min("node").alias("family"),
        _cheapest_banding(F.count("*"), settings).alias("banding"),
    )
    encoder_input_df = join_aggregated(
        vectors_df, banding_df, ["label", "dimensions"]
    ).select(
        F.col("node").alias("id"),
        "family",
        "copies",
        "banding.band_bits",
        "vector",
        "banding.bands",
        "dimensions",
    )
    schema = _ENCODED_SCHEMA.format(deduped_df.schema["vector"].dataType.simpleString())
    return encoder_input_df.mapInArrow(
        partial(_encode_batches, seed=settings.seed), schema
    )


def _compare(index_df: DataFrame, settings: CosineSettings) -> DataFrame:
    """Return each linked vector's link count and smallest connected id, per tile."""
    buckets_df = index_df.select(
        "id",
        "family",
        F.posexplode("keys").alias("band", "key"),
        F.lit(1).alias("weight"),
        F.lit(False).alias("settled"),
    )
    assignments_df = assign_tiles(buckets_df, ["family", "band", "key"], BLOCK_VECTORS)
    tiles_df = partition_by_tile(
        assignments_df.select("tile", "id", "band", "side", "home"),
        index_df.drop("family", "keys"),
    )
    return tiles_df.mapInArrow(partial(_link_tiles, settings=settings), _LINK_SCHEMA)


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return l2_normalize(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    get_quantizer = cache(partial(Quantizer, seed=seed))
    for batch in batches:
        shapes = np.stack(
            [batch[name] for name in ("dimensions", "bands", "band_bits")], axis=1
        )
        for shape in np.unique(shapes, axis=0):
            dimensions, bands, band_bits = shape.tolist()
            group = batch.filter((shapes == shape).all(axis=1))
            quantizer = get_quantizer(dimensions)
            unit_vectors = _to_unit_vectors(group["vector"])
            codes, factors = quantizer.encode(unit_vectors)
            keys = quantizer.band_keys(unit_vectors, bands, band_bits)
            yield (
                group.drop_columns(["bands", "dimensions"])
                .append_column("code", pa.array(map(bytes, codes), pa.binary()))
                .append_column("factor", pa.array(factors, pa.float32()))
                .append_column(
                    "keys", to_list_array(keys.ravel(), np.full(len(keys), bands))
                )
            )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], settings: CosineSettings
) -> Iterator[pa.RecordBatch]:
    get_quantizer = cache(partial(Quantizer, seed=settings.seed))

    def link_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        row_indices = np.arange(len(ids))
        degrees = np.zeros(len(ids), np.int64)
        roots = row_indices
        for left, right in _find_similar_pairs(tile, get_quantizer, settings):
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = union_find(
                len(ids), np.append(left, row_indices), np.append(right, roots)
            )
        result = pa.record_batch({"node": ids, "parent": ids[roots], "links": degrees})
        return result.filter(degrees > 0)

    return coalesce_batches(map(link_tile, iter_tiles(batches)), _ROWS_PER_BATCH)


def _find_similar_pairs(
    tile: pa.RecordBatch,
    get_quantizer: Callable[[int], Quantizer],
    settings: CosineSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the tile's similar pairs, skipping pairs matched in an earlier band."""
    vectors = _to_unit_vectors(tile["vector"])
    quantizer = get_quantizer(vectors.shape[1])
    prior_keys = quantizer.band_keys(
        vectors, tile["band"][0].as_py(), tile["band_bits"][0].as_py()
    )
    step = max(1, _VALUES_PER_STEP // (vectors.shape[1] + prior_keys.shape[1]))
    for left_rows, right_rows in _find_candidate_pairs(
        tile, quantizer, quantizer.rotate(vectors), settings
    ):
        for start in range(0, len(left_rows), step):
            left = left_rows[start : start + step]
            right = right_rows[start : start + step]
            is_new = (prior_keys[left] != prior_keys[right]).all(axis=1)
            left, right = left[is_new], right[is_new]
            is_similar = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                >= settings.threshold
            )
            yield left[is_similar], right[is_similar]


def _find_candidate_pairs(
    tile: pa.RecordBatch,
    quantizer: Quantizer,
    rotated: np.ndarray,
    settings: CosineSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs not pruned by estimated similarity, across blocks and within ``home`` blocks."""
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    factors, side, home = (np.array(tile[name]) for name in ("factor", "side", "home"))
    std_errors = quantizer.standard_error(factors, settings.threshold)
    cutoffs = (
        settings.threshold - settings.confidence * std_errors - _ROUNDING_TOLERANCE
    )
    blocks = np.flatnonzero(side), np.flatnonzero(~side)
    for left, right in [
        blocks,
        *((block, block) for block in blocks if home[block].any()),
    ]:
        estimates = quantizer.estimate(codes[left], factors[left], rotated[right])
        is_candidate = estimates >= cutoffs[left, None]
        i, j = np.nonzero(np.triu(is_candidate, 1) if left is right else is_candidate)
        yield left[i], right[j]
