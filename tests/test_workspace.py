"""Jobs store intermediate results in the shared checkpoint directory to survive executor loss."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from gradeloom.session import bind_to_job_session, get_job_session
from gradeloom.sinks import direct_files, text_files
from gradeloom.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_all,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support.tables import select_sorted, collect_rows


def make_stub_session(master: str, settings: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def make_session_with_shared_dir(spark, checkpoint_dir: str):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    configured_session = make_stub_session(
        master, {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_release_deletes_only_materialized_data_and_scope_cleans_up_across_threads(
    spark, tmp_path
):
    session = make_session_with_shared_dir(spark, str(tmp_path / "shared"))
    session.range(1).write.parquet(str(tmp_path / "given"))
    unscoped_df = materialize(session.range(1))
    with scratch_scope():
        materialize_all(one=session.range(1), other=session.range(2))
    release(session.read.parquet(str(tmp_path / "given")), unscoped_df.select("id"))

    assert len(list(tmp_path.glob("shared/*/*"))) == 1 and (tmp_path / "given").exists()
    release(unscoped_df)
    assert list(tmp_path.glob("shared/*/*")) == []


def test_materialize_with_cleanup_keeps_only_final_result(spark, tmp_path):
    session = make_session_with_shared_dir(spark, str(tmp_path))
    original_conf = session.conf.getAll
    result_df = materialize_with_cleanup(
        session, lambda: materialize(session.range(9).distinct()).groupBy().count()
    )
    assert collect_rows(result_df) == [{"count": 9}]
    assert len(list(tmp_path.glob("*/*"))) == 1 and session.conf.getAll == original_conf


def test_dataframe_binds_to_job_session_that_inherits_caller_config(spark):
    session = spark.newSession()
    session._jconf.setConfString("spark.driver.memory", "7g")
    df = bind_to_job_session(session.range(3))
    job_session = df.sparkSession
    assert (
        job_session is not session
        and get_job_session(job_session) is job_session
        and bind_to_job_session(df) is df
    )
    assert job_session.conf.get("spark.driver.memory") == "7g" and df.count() == 3


def test_file_write_is_atomic_on_task_failure(spark, tmp_path, monkeypatch):
    original_write_file = direct_files._write_file

    def fail_first_attempt_mid_write(filesystem, path, blocks):
        def iter_blocks_with_failure():
            for block in blocks:
                yield block
                if TaskContext.get().attemptNumber() == 0:
                    raise InterruptedError

        return original_write_file(filesystem, path, iter_blocks_with_failure())

    monkeypatch.setattr(direct_files, "_write_file", fail_first_attempt_mid_write)
    blocks_df = spark.range(3).select(
        F.lit("a/list.txt").alias("file"),
        F.col("id").alias("block"),
        F.format_string("%d\n", "id").alias("text"),
    )

    manifest_df = text_files.write_text_files(blocks_df, str(tmp_path))

    assert (tmp_path / "a" / "list.txt").read_text() == "0\n1\n2\n"
    assert [temp_file.read_text() for temp_file in tmp_path.glob("a/.*.draft")] == [
        "0\n"
    ]
    assert select_sorted(collect_rows(manifest_df), "block", "offset", "length") == [
        (0, 0, 2),
        (1, 2, 2),
        (2, 4, 2),
    ]
