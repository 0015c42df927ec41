"""Tests for the corpus jobs CLI."""

import pytest

from gradeloom.llm import cli
from tests.llm.corpus import make_documents_df, write_corpus
from tests.support.tables import select_sorted, collect_rows


def test_job_writes_output(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=make_documents_df(spark, ["a b c d e f", None])
    )
    cli.main(["document_fingerprints", data_dir, str(tmp_path / "out")])
    output_rows = collect_rows(spark.read.parquet(str(tmp_path / "out")))
    assert select_sorted(output_rows, "doc_id", "n_shingles") == [(0, 2), (1, 0)]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "text_duplicates" in capsys.readouterr().out
