"""Write many text files with explicit file names and ordered content.

Spark assembles the text in blocks, in parallel regardless of file size, and a task only streams
the finished blocks of a file to its destination.

Tasks write the files directly when PyArrow can access the file system. Otherwise Spark's writer,
which generates its own file names, writes to a staging folder, and the part files are moved from
there. Both paths produce the same file names and contents.
"""

from functools import partial
from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom import filesystem
from gradeloom.operators.ordering import (
    add_running_aggregates,
    preceding_rows_window,
    concat_ordered,
    running_max,
    running_sum,
)
from gradeloom.sinks import direct_files
from gradeloom.sizing import repartition_if_small
from gradeloom.workspace import materialize, release, run_concurrently

_MAX_CONCURRENT_MOVES = 32


def write_text_files(
    blocks: DataFrame, root: str, read_back: bool = False
) -> DataFrame:
    """Write the ``text`` of each ``file`` to ``root/file``, ordered by ``block``.

    Each file ends with a newline. It becomes visible only when complete and overwrites any existing
    file, so task retries and reruns are idempotent.

    Returns each block's other columns with its byte ``offset`` and ``length``. With ``read_back``,
    which requires blocks to be whole lines, also returns the ``content`` of that byte range.
    """
    context = blocks.sparkSession.sparkContext
    if not filesystem.probe_arrow_access(context, root):
        return _write_with_spark(blocks, root, read_back)
    uri = filesystem.to_arrow_uri(context, root)
    receipts = materialize(direct_files.write(_partition_and_sort_blocks(blocks), uri))
    return direct_files.read(receipts, uri) if read_back else receipts


def _partition_and_sort_blocks(blocks: DataFrame) -> DataFrame:
    # Parallelize small inputs too: they can span thousands of files, each with its own I/O latency.
    return repartition_if_small(
        blocks.repartition("file"), "file"
    ).sortWithinPartitions("file", "block")


def _write_with_spark(blocks: DataFrame, root: str, read_back: bool) -> DataFrame:
    spark = blocks.sparkSession
    staging_dir = f"{root}/staging-{uuid4().hex}"
    blocks = materialize(blocks.withColumn("staged", F.sha2("file", 256)))
    offset = F.zeroifnull(
        F.sum("length").over(preceding_rows_window(["file"], ["block"]))
    )
    block_lengths = blocks.withColumn(
        "length", F.octet_length("text").cast("long")
    ).drop("text")
    receipts = materialize(block_lengths.withColumn("offset", offset))
    try:
        lines = _merge_partial_lines(
            blocks.select(F.col("staged").alias("file"), "block", "text")
        )
        without_last_newline = F.substring("text", 1, F.length("text") - 1)
        _partition_and_sort_blocks(lines).select(
            "file", without_last_newline
        ).write.partitionBy("file").text(staging_dir)
        if read_back:
            receipts = materialize(_with_content(receipts, staging_dir))
        move = partial(filesystem.move_part_file, spark.sparkContext)
        moves = (
            partial(move, f"{staging_dir}/file={file_hash}", f"{root}/{file}")
            for file_hash, file in receipts.select("staged", "file")
            .distinct()
            .toLocalIterator()
        )
        while move_batch := list(islice(moves, _MAX_CONCURRENT_MOVES)):
            run_concurrently(spark, *move_batch)
    finally:
        filesystem.remove_folder(spark.sparkContext, staging_dir)
        release(blocks)
    return receipts.drop("staged")


def _merge_partial_lines(blocks: DataFrame) -> DataFrame:
    """Merge each block that ends mid-line with the next, as Spark writes a newline per row."""
    ends_with_newline = F.col("text").endswith("\n")
    if blocks.where(~ends_with_newline).isEmpty():
        return blocks
    numbered = add_running_aggregates(
        blocks, ["file"], ["block"], line=running_sum(ends_with_newline.cast("int"))
    )
    return numbered.groupBy("file", "line").agg(
        F.min("block").alias("block"),
        concat_ordered(F.col("text"), ["block"]).alias("text"),
    )


def _with_content(receipts: DataFrame, staging_dir: str) -> DataFrame:
    """Read the staged files and add the lines in each receipt's byte range as ``content``."""
    if receipts.isEmpty():
        return receipts.withColumn("content", F.lit(b""))
    reader = receipts.sparkSession.read.schema("value STRING, file STRING")
    lines = materialize(
        reader.text(staging_dir, lineSep="\n").select(
            F.col("file").alias("staged"),
            F.concat("value", F.lit("\n")).alias("line"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    lines_with_offsets = add_running_aggregates(
        lines, ["staged"], ["split", "place"], at=running_sum(F.octet_length("line"))
    )
    block_starts = receipts.select(
        "staged", F.col("offset").alias("at"), F.col("offset").alias("start")
    )
    contents = (
        add_running_aggregates(
            lines_with_offsets.unionByName(block_starts, allowMissingColumns=True),
            ["staged"],
            ["at", F.isnull("start")],
            offset=running_max(F.col("start")),
        )
        .where(F.isnull("start"))
        .groupBy("staged", "offset")
        .agg(concat_ordered(F.col("line"), ["at"]).cast("binary").alias("content"))
    )
    return receipts.join(contents, ["staged", "offset"])
