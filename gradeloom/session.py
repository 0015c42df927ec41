"""Spark session settings that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_SETTINGS = {
    # By default, AQE does not split a skewed partition if that would introduce an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows of a hot key compress so well that partition size understates the processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # A stored attempt takes only about ten bytes, so use smaller partition sizes than usual.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    # Each Arrow batch has several off-heap copies across the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Streaming state never expires, because attempts may arrive arbitrarily late. Keep it on disk,
# checkpoint only the changelog, and disable row count tracking, which costs a read per write.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These can only be set at session startup. Jobs share most of their generated code, so it is
# worth caching, and recording a Python call site for every column doubles planning time.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reduce overhead: each sort and aggregate zeroes a memory page; each stage renders its plan.
    "spark.buffer.pageSize": "4m",
    "spark.sql.ui.explainMode": "simple",
}

_JOB_MARKER_KEY = "spark.gradeloom.job"

# With artifact isolation, each session would recompile all code and start its own Python workers.
_SESSION_SETTINGS = {
    _JOB_MARKER_KEY: "true",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_job_session(spark: SparkSession) -> SparkSession:
    """Return a job-scoped session, so that config changes never leak into the caller's session.

    It inherits the caller's settings and uses this module's as defaults. The job's result is bound
    to this session, so the settings apply whenever the result is evaluated.
    """
    if spark.conf.get(_JOB_MARKER_KEY, None):
        return spark
    job_session = spark.newSession()
    inherited_conf = job_session.conf.getAll
    target_conf = (
        BATCH_SETTINGS | STREAM_SETTINGS | _SESSION_SETTINGS | spark.conf.getAll
    )
    for key, value in target_conf.items() - inherited_conf.items():
        # A builder can leave Spark core settings in a session, which ``conf.set`` would reject.
        job_session._jconf.setConfString(key, value)
    return job_session


def bind_to_job_session(
    df: DataFrame, job_session: SparkSession | None = None
) -> DataFrame:
    """Bind a caller's DataFrame to ``job_session``, or to one from ``get_job_session``."""
    if df.sparkSession.conf.get(_JOB_MARKER_KEY, None):
        return df
    job_session = job_session or get_job_session(df.sparkSession)
    dataset_cls = job_session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(job_session._jsparkSession, df._jdf.logicalPlan()),
        job_session,
    )


@contextmanager
def temporary_default_setting(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when ``spark-submit`` sets it."""
    conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("gradeloom").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()
