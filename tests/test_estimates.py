"""Test sketches and samples against the exact values they approximate."""

from collections import Counter

import pytest

from gradeloom.operators.reconcile import sample_audit
from tests.support.tables import collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audit_sampling_is_uniform_despite_duplicates(spark):
    audit_df = spark.range(2000).selectExpr(
        "id AS course_id",
        "'late' AS reason",
        "'a.xlsx' AS path",
        "explode(sequence(0, 19) || array_repeat(3, 20)) AS row_no",
        "'a@example.edu' AS email",
    )
    sample_counts = Counter(
        row["row_no"] for row in collect_rows(sample_audit(audit_df, size=5, seed=0))
    )
    assert [sample_counts[row_no] for row_no in range(20)] == pytest.approx(
        [500] * 20, abs=80
    )
