"""Column definitions and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.session import bind_to_job_session, get_job_session
from gradeloom.sizing import scale_shuffle_partitions_for

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` in a job session and scale shuffle partitions to fit."""
    return as_corpus_table(
        get_job_session(spark).read.parquet(f"{data_dir}/{name}.parquet"), name
    )


def as_corpus_table(df: DataFrame, name: str) -> DataFrame:
    """Bind ``df`` to a job session, select the table's columns and scale shuffle partitions."""
    table = bind_to_job_session(df).select(*COLUMNS[name])
    scale_shuffle_partitions_for(table)
    return table
