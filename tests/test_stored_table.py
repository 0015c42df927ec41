"""Test stored table commits: replays, incomplete writes and compaction."""

import pytest

from gradeloom.sinks import stored_table
from gradeloom.sinks.stored_table import KeyedTable, StoredTable
from tests.support.tables import select_sorted, collect_rows


@pytest.fixture
def frame(spark):
    def make_df(*pairs):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(name, value)"
        )

    return make_df


def read_name_value_pairs(table: StoredTable | KeyedTable) -> list[tuple]:
    return select_sorted(collect_rows(table.read()), "name", "value")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "none")).read()


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path, frame):
    table = StoredTable(spark, str(tmp_path))
    snapshot_df = table.replace(frame(("a", 1)))
    table.replace(frame(("b", 2)))
    assert read_name_value_pairs(table) == [("b", 2)]
    assert collect_rows(snapshot_df) == [{"name": "a", "value": 1}]


def test_commit_replay_is_idempotent(spark, tmp_path, frame):
    table = StoredTable(spark, str(tmp_path))
    for commit_no in (0, 1, 1, 0):
        table.append(frame(("a", commit_no)), commit_no)
    assert read_name_value_pairs(table) == [("a", 0), ("a", 1)]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path, frame):
    table = StoredTable(spark, str(tmp_path))
    table.append(frame(("a", 1)), 0)
    table.append(frame(("half", 2)), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert read_name_value_pairs(table) == [("a", 1)]
    table.append(frame(("b", 2)), 1)
    assert read_name_value_pairs(table) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("live_commits", [2, 24])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, tmp_path, frame, monkeypatch, live_commits
):
    monkeypatch.setattr(stored_table, "COMMITS_PER_MERGE", live_commits)
    table = KeyedTable(spark, str(tmp_path), key=["name"])
    table.upsert(frame(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(frame(("a", 3)), clearing=frame(("a", 0), ("b", 0)))
    assert read_name_value_pairs(table) == [("a", 3), ("c", 1), ("d", 1)]
    table.upsert(frame(("e", 4)), clearing=frame(("c", 0)))
    table.upsert(frame(("b", 5), ("b", 6)))
    assert read_name_value_pairs(table) == [
        ("a", 3),
        ("b", 5),
        ("b", 6),
        ("d", 1),
        ("e", 4),
    ]
    _, *later_commits = sorted(tmp_path.iterdir())
    assert any("full" in commit_dir.name for commit_dir in later_commits) == (
        live_commits == 2
    )


def test_compaction_limits_live_commits_and_write_amplification(
    spark, tmp_path, frame, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMMITS_PER_MERGE", 3)
    table = StoredTable(spark, str(tmp_path))
    for commit_no in range(13):
        table.append(frame(("a", commit_no)), commit_no)

    assert read_name_value_pairs(table) == [("a", n) for n in range(13)]
    live_commits = {
        file.split("/")[-2].rpartition("-")[0] for file in table.read().inputFiles()
    }
    assert live_commits == {
        "0000000008-since0",
        "0000000011-since9",
        "0000000012-delta",
    }
    assert spark.read.parquet(str(tmp_path / "*")).count() == 27


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path, frame, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["name"], bucket_by=["name"])
    monkeypatch.setattr(stored_table, "BYTES_PER_BUCKET", 1)
    table.upsert(spark.range(100).selectExpr("string(id) AS name", "0 AS value"))
    monkeypatch.undo()
    table.upsert(frame(("7", 1)), clearing=frame(("8", 0)))

    matched_df = table.matching(frame(("7", 0), ("8", 0), ("9", 0)), ["name"])

    assert select_sorted(collect_rows(matched_df), "name", "value") == [
        ("7", 1),
        ("9", 0),
    ]
    assert len(matched_df.inputFiles()) <= 5 < len(table.read().inputFiles())
    assert len(collect_rows(stored_table.read_table(spark, str(tmp_path)))) == 99
