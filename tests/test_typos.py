"""Fuzzy email matching finds every single-character edit, at any position and string length."""

import string

from gradeloom.plans.data_quality import suggest_email_matches
from tests.support.tables import select_sorted, collect_rows, write_tables

EDIT_ALPHABET = "é😀" + string.ascii_lowercase


def generate_single_edits(text: str) -> set[str]:
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    insertions = {f"{prefix}_{suffix}" for prefix, suffix in splits}
    substitutions = {f"{prefix}_{suffix[1:]}" for prefix, suffix in splits if suffix}
    deletions = {prefix + suffix[1:] for prefix, suffix in splits if suffix}
    return insertions | substitutions | deletions


def test_matches_all_single_edits_and_no_double_edits(spark, tmp_path):
    roster_emails = {
        length: EDIT_ALPHABET[:length] for length in range(len(EDIT_ALPHABET))
    }
    roster_emails[-1] = EDIT_ALPHABET * 20
    expected = [
        (n, variant, email, 1)
        for n, email in roster_emails.items()
        for variant in generate_single_edits(email)
    ]
    expected += [(n, f"_{email}_", None, None) for n, email in roster_emails.items()]
    expected += [
        (9, " é😀ABCDEFG ", roster_emails[9], 0),
        (9, "é😀bacdefg", None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        roster=[{"course_id": n, "email": email} for n, email in roster_emails.items()],
        quiz_attempts=[
            {"course_id": n, "email": variant} for n, variant, *_ in expected
        ],
    )

    suggestions = collect_rows(suggest_email_matches(spark, data_dir))

    assert select_sorted(
        suggestions, "course_id", "email", "roster_email", "distance"
    ) == sorted(expected)


def test_oversized_email_is_compared_without_truncation(spark, tmp_path):
    long_email = "a" * 200_000
    attempts = [
        {"course_id": 1, "email": long_email + suffix} for suffix in ("b", "bc")
    ]
    data_dir = write_tables(
        tmp_path, roster=[{"course_id": 1, "email": long_email}], quiz_attempts=attempts
    )
    suggestions = collect_rows(suggest_email_matches(spark, data_dir))
    assert {row["email"][-2:]: row["distance"] for row in suggestions} == {
        "ab": 1,
        "bc": None,
    }
