"""Parquet tables with atomic commits, so that an interrupted job never exposes a partial write.

A table is a folder of numbered Parquet commit folders and supports one writer at a time. A commit
becomes visible once Spark writes its ``_SUCCESS`` marker. A *full* commit is a snapshot of the
table; any other holds the changes *since* the commit number in its name. Recent commits are
periodically compacted into a new one, so few are live and a row is rewritten only a logarithmic
number of times. Nothing is overwritten or deleted, so concurrent reads are safe; folders superseded
by a newer commit may be cleaned up.

Writing with a ``commit_no`` at or below the latest commit is a no-op. A stream passes its batch id,
which makes batch replays idempotent.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom import filesystem
from gradeloom.functions.columns import is_false_or_null
from gradeloom.operators.joins import join_aggregated, semi_join, anti_join
from gradeloom.sizing import estimate_input_bytes, get_shuffle_partitions

# Number of commits of a similar span that are compacted into one.
COMMITS_PER_MERGE = 8

# Target input size per bucket of a commit. The bucket count is rounded down to a power of two.
BYTES_PER_BUCKET = 32 * 2**20
_MAX_BUCKETS = 2**14

_COMMIT_FOLDER_PATTERN = re.compile(
    r"(\d+)-(full|delta|since(\d+))-(?:(\d+)buckets-)?[0-9a-f]+"
)
_NO_BUCKET = "bucket=none"


class _Commit(NamedTuple):
    number: int
    since: int
    is_full: bool
    buckets: int
    folder: str


class _CommitFolders:
    """Base class that numbers, writes and reads the commit folders of a table.

    Args:
        bucket_by: Columns used to hash-partition large commits, so that ``matching`` can prune
            buckets.
        schema: Schema of the empty DataFrame returned when the table has no commits. Without it,
            reading such a table raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str] = (),
        schema: str = "",
    ):
        self.spark = spark
        self.path = path
        self.bucket_by = list(bucket_by)
        self._declared_schema = schema
        self._written_schema = None

    def last_commit(self) -> int | None:
        """Return the latest commit number, or ``None`` if the table has no commits."""
        return next((commit.number for commit in self._live_commits()), None)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last_commit() is not None

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._content(list(self._live_commits()))

    def matching(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join the table with ``lookup`` on ``keys``, which must include ``bucket_by``."""
        commits = list(self._live_commits())
        bucket_ids = None
        if (max_buckets := max((commit.buckets for commit in commits), default=1)) > 1:
            bucket_ids = [
                row[0]
                for row in lookup.select(self._bucket(max_buckets)).distinct().collect()
            ]
        rows = self._content(commits, bucket_ids)
        return semi_join(rows, lookup, keys).select(rows.columns)

    def _content(
        self, commits: Sequence[_Commit], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        return self._read(commits, bucket_ids)

    def _has_reached(self, commit_no: int | None) -> bool:
        return commit_no is not None and commit_no < self._next_number()

    def _next_number(self) -> int:
        last = self.last_commit()
        return 0 if last is None else last + 1

    def _live_commits(self) -> Iterator[_Commit]:
        """Yield the completed commits that have not been superseded, newest first."""
        context = self.spark.sparkContext
        covered_from = None
        for name in reversed(filesystem.list_names(context, self.path)):
            folder = f"{self.path}/{name}"
            match = _COMMIT_FOLDER_PATTERN.fullmatch(name)
            if not match or (
                covered_from is not None and int(match[1]) >= covered_from
            ):
                continue
            if filesystem.is_file(context, f"{folder}/_SUCCESS"):
                is_full = match[2] == "full"
                covered_from = 0 if is_full else int(match[3] or match[1])
                yield _Commit(
                    int(match[1]), covered_from, is_full, int(match[4] or 1), folder
                )

    def _due_for_merging(self) -> list[_Commit]:
        """Return the recent commits to compact into the next one, cascading through full tiers."""
        commits, num_selected, span = list(self._live_commits()), 0, 1
        while (
            len(tier := commits[num_selected : num_selected + COMMITS_PER_MERGE - 1])
            == COMMITS_PER_MERGE - 1
        ):
            span *= COMMITS_PER_MERGE
            if any(commit.number - commit.since + 1 >= span for commit in tier):
                break
            num_selected += len(tier)
        return commits[:num_selected]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), num_buckets).alias("bucket")

    def _write(self, rows: DataFrame, number: int, since: int | None) -> _Commit:
        """Write the changes from commit ``since`` on, or a full snapshot if it is ``None``."""
        target_buckets = (
            estimate_input_bytes(rows) // BYTES_PER_BUCKET if self.bucket_by else 0
        )
        target_buckets = min(
            target_buckets, get_shuffle_partitions(self.spark), _MAX_BUCKETS
        )
        num_buckets = 2 ** max(target_buckets.bit_length() - 1, 0)
        kind = (
            "full" if since is None else "delta" if since == number else f"since{since}"
        )
        bucket_label = f"{num_buckets}buckets-" if num_buckets > 1 else ""
        folder = f"{self.path}/{number:010d}-{kind}-{bucket_label}{uuid4().hex}"
        writer, self._written_schema = rows.write, rows.schema
        if num_buckets > 1:
            # An empty partition lets readers infer the schema even if every bucket is pruned.
            rows.limit(0).write.parquet(f"{folder}/{_NO_BUCKET}")
            bucketed = rows.select("*", self._bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
            writer = bucketed.write.mode("append").partitionBy("bucket")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        return _Commit(number, since or 0, since is None, num_buckets, folder)

    def _read(
        self, commits: Sequence[_Commit], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if not commits and not self._declared_schema:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        if not commits:
            return self.spark.createDataFrame([], self._declared_schema).limit(0)
        folders = [
            folder for commit in commits for folder in self._folders(commit, bucket_ids)
        ]
        return self.spark.read.load(
            folders, "parquet", self._written_schema, recursiveFileLookup=True
        )

    def _folders(self, commit: _Commit, bucket_ids: list[int] | None) -> list[str]:
        if bucket_ids is None or commit.buckets == 1:
            return [commit.folder]
        partitions = {
            _NO_BUCKET,
            *(f"bucket={bucket % commit.buckets}" for bucket in bucket_ids),
        }
        names = filesystem.list_names(self.spark.sparkContext, commit.folder)
        return [f"{commit.folder}/{name}" for name in names if name in partitions]


class StoredTable(_CommitFolders):
    """A table that supports overwrite and append. Rows are stored without metadata columns."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._read([self._write(rows, self._next_number(), since=None)])

    def append(self, rows: DataFrame, commit_no: int) -> None:
        """Append ``rows`` to the table."""
        if self._has_reached(commit_no):
            return
        if to_compact := self._due_for_merging():
            rows = rows.unionByName(self._read(to_compact))
        self._write(
            rows, commit_no, since=to_compact[-1].since if to_compact else commit_no
        )


class KeyedTable(_CommitFolders):
    """A merge-on-read table: a commit writes only its own keys and replaces all of their rows.

    Stored rows have a ``commit_no`` column whose metadata lists the key columns. A key is deleted
    by a tombstone row with ``live`` set to false. ``bucket_by`` must be a subset of the key.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], **layout):
        super().__init__(spark, path, **layout)
        self.key = list(key)

    def upsert(
        self,
        rows: DataFrame,
        clearing: DataFrame | None = None,
        commit_no: int | None = None,
    ) -> None:
        """Replace the stored rows of each key in ``rows``, and delete the keys in ``clearing``."""
        if self._has_reached(commit_no):
            return
        number = self._next_number() if commit_no is None else commit_no
        since = number if self.exists() else None
        changes = rows.withColumn("live", F.lit(True))
        if clearing is not None and since is not None:
            tombstones = clearing.select(*self.key, F.lit(False).alias("live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if to_compact := self._due_for_merging():
            changes = changes.unionByName(
                anti_join(self._newest(to_compact), changes, self.key)
            )
            since = None if to_compact[-1].is_full else to_compact[-1].since
        commit_column = (
            F.lit(number).cast("bigint").alias("commit_no", metadata={"key": self.key})
        )
        output_rows = changes.where("live") if since is None else changes
        self._write(
            output_rows.select(*rows.columns, "live", commit_column), number, since
        )

    def _content(
        self, commits: Sequence[_Commit], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if not commits:
            return self._read(commits)
        return self._newest(commits, bucket_ids).where("live").drop("live")

    def _newest(
        self, commits: Sequence[_Commit], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest of ``commits`` that contains the key."""
        rows = self._read(commits, bucket_ids)
        if len(commits) == 1:
            return rows.drop("commit_no")
        commit_no = F.col("commit_no")
        latest_commit_by_key = (
            rows.where(commit_no > commits[-1].number)
            .groupBy(self.key)
            .agg(F.max(commit_no).alias("newest"))
        )
        return (
            join_aggregated(rows, latest_commit_by_key, self.key, "left")
            .where(is_false_or_null(commit_no < F.col("newest")))
            .select(rows.drop("commit_no").columns)
        )


def overwrite_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``<out_dir>/<name>`` with ``rows`` and return the stored rows."""
    return StoredTable(rows.sparkSession, f"{out_dir}/{name}").replace(rows)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the ``StoredTable`` or ``KeyedTable`` at ``path``."""
    rows = StoredTable(spark, path).read()
    if "commit_no" not in rows.columns:
        return rows
    return KeyedTable(spark, path, rows.schema["commit_no"].metadata["key"]).read()
