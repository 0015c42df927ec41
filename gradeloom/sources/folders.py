"""List and read uploaded files from a table or from per-course folders.

Spark's ``binaryFile`` source skips empty files and names starting with ``_`` or ``.``. The intake
check must report those too, so executor tasks list the folders and read the files directly.
"""

import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gradeloom import filesystem
from gradeloom.session import get_job_session
from gradeloom.sizing import (
    get_parallelism,
    estimate_input_bytes,
    get_shuffle_partitions,
    scale_shuffle_partitions,
)
from gradeloom.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decoding is slow, so repartition the files unless there is already this much input per core.
_FULL_SPLIT_BYTES = 64 * 2**20

_FILE_FIELDS = {
    "course_id": pa.int64(),
    "path": pa.string(),
    "received_at": pa.timestamp("us"),
}
_LISTING_SCHEMA = pa.schema(_FILE_FIELDS | {"folder": pa.string(), "size": pa.int64()})
_CONTENT_SCHEMA = pa.schema(_FILE_FIELDS | {"content": pa.binary()})


class UploadedFiles(NamedTuple):
    """A listing of uploaded files whose content is read on demand.

    Attributes:
        listed: The ``course_id``, ``path`` and ``received_at`` of every file.
        read: Returns the files matching a path filter, with their ``content``, distributed
            across tasks. No other file is opened.
    """

    listed: DataFrame
    read: Callable[[Column], DataFrame]


def list_files_in_table(table: DataFrame) -> UploadedFiles:
    """List the files in a table like ``course_files``. Path filters are pushed down to the scan."""

    def read_matching(path_filter: Column) -> DataFrame:
        parallelism = get_parallelism(table.sparkSession)
        if estimate_input_bytes(table) >= parallelism * _FULL_SPLIT_BYTES:
            return table.where(path_filter)
        return table.where(path_filter).repartition(parallelism, "course_id", "path")

    return UploadedFiles(table.select(*_FILE_FIELDS), read_matching)


def list_files_in_folders(spark: SparkSession, root: str) -> UploadedFiles:
    """List ``<root>/<course_id>/<path>`` files and scale the job session's shuffles to their size.

    ``received_at`` is the modification time in UTC. Folders not named by course ID are ignored.
    """
    job = get_job_session(spark)
    uri = filesystem.to_arrow_uri(spark.sparkContext, root)
    listing = materialize(
        job.range(1, numPartitions=1)
        .mapInArrow(partial(_list_folders, root=uri), "folder STRING")
        .repartition(get_parallelism(job), "folder")
        .mapInArrow(partial(_list_files, root=uri), from_arrow_schema(_LISTING_SCHEMA))
    )
    scale_shuffle_partitions(job, listing.agg(F.sum("size")).first()[0] or 0)

    def read_matching(path_filter: Column) -> DataFrame:
        matching_files = listing.where(path_filter).repartition(
            get_shuffle_partitions(job), "folder", "path"
        )
        return matching_files.mapInArrow(
            partial(_read_files, root=uri), from_arrow_schema(_CONTENT_SCHEMA)
        )

    return UploadedFiles(listing.select(*_FILE_FIELDS), read_matching)


def _list_folders(_: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    names = [
        entry.base_name
        for entry in fs.get_file_info(FileSelector(base_path))
        if not entry.is_file and re.fullmatch("[0-9]{1,18}", entry.base_name)
    ]
    yield pa.record_batch({"folder": pa.array(names, pa.string())})


def _list_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        prefix, course_fields = f"{base_path}/{folder}/", {
            "course_id": int(folder),
            "folder": folder,
        }
        files = [
            course_fields
            | {"path": entry.path.removeprefix(prefix)}
            | {"received_at": entry.mtime, "size": entry.size}
            for entry in fs.get_file_info(FileSelector(prefix, recursive=True))
            if entry.is_file
        ]
        yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    for file in (file for batch in batches for file in batch.to_pylist()):
        with fs.open_input_file(
            f"{base_path}/{file['folder']}/{file['path']}"
        ) as stream:
            yield pa.RecordBatch.from_pylist(
                [file | {"content": stream.read()}], _CONTENT_SCHEMA
            )
