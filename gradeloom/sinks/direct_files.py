"""Write and read blocks of named text files directly from executor tasks; see ``text_files``."""

import posixpath
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.sizing import get_parallelism

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECEIPTS_PER_BATCH = 1000


def write(blocks: DataFrame, root: str) -> DataFrame:
    """Lazily write ``blocks`` to files under the URI ``root``, returning one receipt per block.

    A receipt is the block's row with ``text`` replaced by its byte ``offset`` and ``length``. The
    files are written when the result is evaluated. The blocks of a file must be contiguous and
    ordered within one partition.
    """
    receipt_schema = (
        _copy_schema(blocks.drop("text")).add("offset", "long").add("length", "long")
    )
    write_fn = partial(
        _write_blocks, root=root, receipt=to_arrow_schema(receipt_schema)
    )
    return blocks.mapInArrow(write_fn, receipt_schema)


def read(receipts: DataFrame, root: str) -> DataFrame:
    """Read each receipt's byte range into ``content``. Blocks of one file are read in parallel."""
    repartitioned = receipts.repartition(
        get_parallelism(receipts.sparkSession), "file", "offset"
    )
    schema = _copy_schema(receipts).add("content", "binary")
    return repartitioned.mapInArrow(partial(_read_blocks, root=root), schema)


def _copy_schema(table: DataFrame) -> StructType:
    return StructType(list(table.schema.fields))


def _write_blocks(
    batches: Iterator[pa.RecordBatch], root: str, receipt: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    blocks = (block for batch in batches for block in batch.to_pylist())
    receipts = (
        block_receipt
        for file, file_blocks in groupby(blocks, itemgetter("file"))
        for block_receipt in _write_file(fs, f"{base_path}/{file}", file_blocks)
    )
    while receipt_batch := list(islice(receipts, _RECEIPTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(receipt_batch, receipt)


def _write_file(system: FileSystem, path: str, blocks: Iterator[dict]) -> list[dict]:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    system.create_dir(folder)
    receipts, offset = [], 0
    with system.open_output_stream(temp_path) as stream:
        for block in blocks:
            length = stream.write(block.pop("text").encode())
            receipts.append(block | {"offset": offset, "length": length})
            offset += length
    system.move(temp_path, path)
    return receipts


def _read_blocks(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    for batch in batches:
        for index, receipt in enumerate(batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{receipt['file']}") as file:
                content = file.read_at(receipt["length"], receipt["offset"])
            yield batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
