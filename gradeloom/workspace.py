"""Manage the shared checkpoint directory and the intermediate DataFrames materialized in it."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gradeloom import filesystem
from gradeloom.session import temporary_default_setting

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths of the DataFrames returned by ``materialize``. ``release`` only ever deletes these paths.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gradeloom-"))
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the checkpoint directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/gradeloom-output-{uuid4().hex}"


@cache
def _get_scratch_dir(context: SparkContext, parent: str) -> str:
    return filesystem.make_temporary_folder(context, parent)


def materialize(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``table`` to Parquet under the checkpoint directory and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner
    accurate size statistics for choosing join strategies. The files are deleted when the result
    is released or the application ends.
    """
    spark = table.sparkSession
    path = f"{_get_scratch_dir(spark.sparkContext, get_checkpoint_dir(spark))}/{uuid4().hex}"
    table.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(table.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``, which must no longer be in use."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            filesystem.remove_folder(df.sparkSession.sparkContext, path)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the DataFrames materialized inside the ``with`` block and release them on exit."""
    scoped_dfs = []
    token = _materialized_in_scope.set(scoped_dfs)
    try:
        yield scoped_dfs
    finally:
        _materialized_in_scope.reset(token)
        release(*scoped_dfs)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate files.

    Shuffle files are cleaned up as soon as each step finishes so they do not accumulate on disk.
    """
    with temporary_default_setting(
        spark, _SHUFFLE_CLEANUP_KEY, "true"
    ), scratch_scope() as scoped_dfs:
        result = materialize(compute())
        scoped_dfs.remove(result)
    _materialized_in_scope.get([]).append(result)
    return result


def materialize_all(**tables: DataFrame) -> dict[str, DataFrame]:
    """Materialize independent DataFrames concurrently and return them keyed by argument name."""
    spark = next(iter(tables.values())).sparkSession
    actions = (partial(materialize, table) for table in tables.values())
    return dict(zip(tables, run_concurrently(spark, *actions)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
