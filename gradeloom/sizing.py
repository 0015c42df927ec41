"""Partitioning, broadcast and skew heuristics based on table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A single task processes this much on-disk data in seconds, even if every row has the same key.
ONE_TASK_BYTES = 16 * 2**20

# A key with more rows than this is skewed. Sampling about 1,000 of them is enough to detect it.
ONE_TASK_ROWS = 500_000
_SAMPLE_ROWS = 1000

# Target input size per initial shuffle partition. The count is capped to limit Spark's overhead.
INPUT_BYTES_PER_PARTITION = 16 * 2**20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_PARTITIONS = 100_000

# Target input size for tasks that buffer full rows, which expand roughly 30x in memory.
HELD_BYTES_PER_TASK = 8 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    default_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    return max(
        get_parallelism(spark),
        int(spark.conf.get(_INITIAL_PARTITIONS_KEY, default_partitions)),
    )


def scale_shuffle_partitions(job: SparkSession, input_bytes: int) -> None:
    """Increase the job session's shuffle partition count as needed to keep partitions small.

    Adaptive query execution coalesces the partitions of smaller shuffles at runtime.
    """
    num_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if num_partitions > get_shuffle_partitions(job):
        # Stateful streaming queries only honor spark.sql.shuffle.partitions.
        for conf_key in (_INITIAL_PARTITIONS_KEY, _SHUFFLE_PARTITIONS_KEY):
            job.conf.set(conf_key, str(num_partitions))


def scale_shuffle_partitions_for(table: DataFrame) -> None:
    """Apply ``scale_shuffle_partitions`` to the table's job session if the input size is known."""
    if (
        input_bytes := estimate_input_bytes(table)
    ) < table.sparkSession._jconf.defaultSizeInBytes():
        scale_shuffle_partitions(table.sparkSession, input_bytes)


def tune_partitions_for_sort(table: DataFrame) -> None:
    """Size the job session's scan and shuffle partitions for sorting full rows of ``table``."""
    job = table.sparkSession
    job.conf.set(
        _MAX_PARTITION_BYTES_KEY,
        str(min(job._jconf.filesMaxPartitionBytes(), HELD_BYTES_PER_TASK)),
    )
    if (input_bytes := estimate_input_bytes(table)) < job._jconf.defaultSizeInBytes():
        scale_shuffle_partitions(
            job, input_bytes * INPUT_BYTES_PER_PARTITION // HELD_BYTES_PER_TASK
        )


def estimate_input_bytes(table: DataFrame) -> int:
    """Estimate the total size of a table's source files. An unknown size counts as very large."""
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner puts a table within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_one_task(table: DataFrame) -> bool:
    """Return whether the table's input is small enough to ignore skew."""
    return estimate_input_bytes(table) < ONE_TASK_BYTES


def find_skewed_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys estimated to have more than ``ONE_TASK_ROWS`` rows.

    Counts come from a sample, so use them only to choose between equivalent plans.
    """
    fraction = min(1.0, _SAMPLE_ROWS / ONE_TASK_ROWS)
    sample_counts = (
        table.select(*keys).sample(fraction, seed=0).dropna().groupBy(*keys).count()
    )
    return sample_counts.where(F.col("count") > fraction * ONE_TASK_ROWS).drop("count")


def has_skewed_keys(table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``find_skewed_keys`` finds any. Scans the keys unless the table is small."""
    return not (fits_one_task(table) or find_skewed_keys(table, keys).isEmpty())


def repartition_if_small(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input by ``keys`` so it uses all cores instead of one or two tasks.

    Use before expensive per-row work. Larger inputs are returned unchanged.
    """
    return (
        table.repartition(get_parallelism(table.sparkSession), *keys)
        if fits_one_task(table)
        else table
    )
