"""Cluster near-duplicate documents with SuperMinHash LSH, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. Signatures are split into bands, and documents that match on a band share a *bucket*.
3. Each bucket member is compared with the bucket's most representative member. This alone connects
   most of a near-duplicate cluster, in time linear in its size.
4. In buckets that still span multiple components, all remaining pairs are compared in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.functions.columns import is_false_or_null
from gradeloom.llm.batches import map_texts, slice_bounds, to_list_array
from gradeloom.llm.columns import pack_rows, unpack_rows
from gradeloom.llm.linking import (
    EDGE_SCHEMA,
    iter_tiles,
    partition_by_tile,
    coalesce_batches,
    assign_tiles,
    spanning_forest,
    union_find,
    unite,
)
from gradeloom.llm.shingles import (
    band_keys,
    intersection_sizes,
    shingle_sets,
    superminhash,
)
from gradeloom.operators.joins import join_aggregated, semi_join, anti_join
from gradeloom.sizing import repartition_if_small
from gradeloom.workspace import materialize_with_cleanup, materialize, release

# Approximate size of each block in a tile: in shingles, or in documents when they are short.
BLOCK_SHINGLES = 2**18
BLOCK_DOCUMENTS = 256

# Above this many blocks, pruning a bucket is cheaper than building all of its tiles.
CROWDED_BLOCKS = 8

_SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with a probability of about ``(1 - s**band_rows)
    ** bands``. With the defaults, this false negative rate is 5e-6 at the threshold and 5e-8 at 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is
    kept. Null or blank texts have no shingles and are never linked.

    Rows with the same id form one document, which can be linked through any of their texts. Rows
    with a null id are never linked and are kept with a null component. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    return materialize_with_cleanup(
        docs.sparkSession, partial(_cluster_documents, texts, settings)
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.equal_null("id", "component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = find_near_duplicates(docs, settings, id_col=id_col, text_col=text_col)
    duplicate_ids = clusters.where("NOT kept").select(F.col(id_col).alias("id"))
    # Deduplicate on a hash: using the text itself as a key would shuffle it twice per row.
    keyed = pack_rows(docs, id=F.col(id_col), text_hash=F.xxhash64(text_col))
    return unpack_rows(
        anti_join(keyed, duplicate_ids, ["id"]).dropDuplicates(["id", "text_hash"])
    )


def _cluster_documents(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each row's ``id``, ``n_shingles`` and connected ``component``."""
    sketch = map_texts(
        F.col("text"),
        lambda: partial(_compute_sketches, settings=settings),
        _SKETCH_SCHEMA,
    )
    sketches = materialize(
        repartition_if_small(texts)
        .select("id", sketch.alias("its"))
        .select("id", "its.*")
    )
    unique_sketches = materialize(
        sketches.where((F.col("n_shingles") > 0) & F.isnotnull("id"))
        .groupBy("digest", "n_shingles")
        .agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"))
    )
    canonical_ids = unique_sketches.select("digest", F.col("id").alias("parent"))
    rows = materialize(
        sketches.join(canonical_ids, "digest", "left").select(
            "id", "n_shingles", "parent"
        )
    )
    members = _find_shared_buckets(unique_sketches)
    release(sketches, unique_sketches)
    exact_edges = rows.where(F.col("parent") < F.col("id")).select(
        F.col("id").alias("node"), "parent"
    )
    components = unite(
        exact_edges.union(_find_verified_edges(members, texts, settings))
    )
    return _with_components(rows.drop("parent"), components)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per member of each multi-member ``bucket``, with its size as ``crowd``."""
    members = sketches.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    return materialize(
        join_aggregated(members, bucket_sizes.where(F.col("crowd") > 1), ["bucket"])
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges that form the same components as all similar pairs within buckets would."""
    texts = materialize(
        semi_join(texts.dropna(), members, ["id"])
        .withColumn("text", F.make_valid_utf8("text"))
        .distinct()
    )
    leader_edges = unite(_compare(_group_by_leader(members), texts, settings))
    unresolved = materialize(
        _group_unresolved_buckets(_with_components(members, leader_edges))
    )
    remaining_edges = _compare(
        _prune_large_groups(unresolved, texts, settings), texts, settings
    )
    release(texts, unresolved)
    return leader_edges.union(remaining_edges)


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("component", F.coalesce("parent", "id")).drop("parent")


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group members by bucket leader, marking all but the leader as ``settled``.

    A bucket's leader is the member whose buckets have the largest total size. Among near
    duplicates, it is the closest to their common original and so the most likely to match the rest.
    """
    total_bucket_size = F.sum("crowd").over(Window.partitionBy("id"))
    leaders = (
        members.withColumn("company", total_bucket_size)
        .groupBy("bucket")
        .agg(F.min_by("id", F.struct(-F.col("company"), "id")).alias("group"))
    )
    group_members = (
        join_aggregated(members, leaders, ["bucket"])
        .select("group", "id", "n_shingles")
        .distinct()
    )
    return materialize(
        group_members.withColumn("settled", F.col("id") != F.col("group"))
    )


def _group_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Build a group per multi-component bucket, marking its largest component as ``settled``.

    Buckets with identical members are deduplicated into one group.
    """
    bucket_components = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("id", "n_shingles")).alias("roll"),
    )
    unresolved = (
        bucket_components.groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max_by("component", F.struct("size", "component")).alias("largest"),
            F.bit_xor(F.xxhash64("component", "size", "roll")).alias("roll"),
        )
        .where(F.col("components") > 1)
        .groupBy("roll", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_aggregated(members, unresolved, ["bucket"]).select(
        F.col("bucket").alias("group"),
        "id",
        "n_shingles",
        "component",
        (F.col("component") == F.col("largest")).alias("settled"),
    )


def _prune_large_groups(
    groups: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop members of large groups that provably cannot match another component in the group.

    Large groups mostly consist of documents that share one passage and little else. A document's
    overlap with another component is bounded by its shingles that occur in multiple components. It
    is pruned if that bound is too low to reach the threshold even with the smallest member.
    """
    large_groups = (
        groups.groupBy("group")
        .agg(
            F.sum(_document_weight()).alias("load"),
            F.min("n_shingles").alias("smallest"),
        )
        .where(F.col("load") > CROWDED_BLOCKS * BLOCK_SHINGLES)
    )
    if large_groups.isEmpty():
        return groups
    candidates = (
        semi_join(groups, large_groups, ["group"]).select("id", "component").distinct()
    )
    shingle_fn = partial(_shingle_lists, shingle_words=settings.shingle_words)
    sets = map_texts(F.col("text"), lambda: shingle_fn, "ARRAY<BIGINT>")
    shingles = candidates.join(texts, "id").select(
        "id", "component", F.explode(sets).alias("hash")
    )
    shared_shingles = (
        shingles.groupBy("hash")
        .agg((F.min("component") < F.max("component")).alias("is_common"))
        .where("is_common")
    )
    shared_counts = (
        join_aggregated(shingles, shared_shingles, ["hash"])
        .groupBy("id")
        .agg(F.count("*").alias("reach"))
    )
    max_intersection = F.least(F.zeroifnull("reach"), "n_shingles")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    is_prunable = F.isnotnull("smallest") & (
        max_intersection / min_union < settings.threshold
    )
    with_stats = join_aggregated(
        join_aggregated(groups, large_groups, ["group"], "left"),
        shared_counts,
        ["id"],
        "left",
    )
    return materialize(
        with_stats.where(is_false_or_null(is_prunable)).select(groups.columns)
    )


def _document_weight() -> Column:
    return F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))


def _compare(
    groups: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges for the similar pairs within each ``group`` that are not both ``settled``."""
    assignments = assign_tiles(
        groups.withColumn("weight", _document_weight()), ["group"], BLOCK_SHINGLES
    )
    tiles = partition_by_tile(assignments.select("tile", "id"), texts)
    return materialize(
        tiles.mapInArrow(partial(_link_tiles, settings=settings), EDGE_SCHEMA)
    )


def _compute_sketches(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    sets = shingle_sets(texts, settings.shingle_words)
    signatures = superminhash(sets, settings.bands * settings.band_rows, settings.seed)
    buckets = band_keys(signatures, settings.bands)
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, sets), pa.int64()),
            pa.array(xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets),
            to_list_array(buckets.ravel(), np.full(len(sets), settings.bands)),
        ],
        ["n_shingles", "digest", "buckets"],
    )


def _shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    return to_list_array(
        np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                sets = _shingle_lists(batch["text"][start:end], settings.shingle_words)
                yield batch[start:end].select(["tile", "id"]).append_column("set", sets)

    def find_tile_edges(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids = tile["id"].to_numpy()
        sizes = tile["set"].value_lengths().to_numpy()
        intersection = intersection_sizes(tile["set"].flatten().to_numpy(), sizes)
        union = np.maximum(sizes[:, None] + sizes - intersection, 1)
        left, right = np.nonzero(intersection / union >= settings.threshold)
        roots = union_find(len(ids), left, right)
        return spanning_forest(ids, ids[roots])

    return coalesce_batches(
        map(find_tile_edges, iter_tiles(iter_shingled_batches())), _EDGES_PER_BATCH
    )
