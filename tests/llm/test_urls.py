"""Tests for URL rule matching against a brute-force search. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import jobs, urls
from tests.llm.corpus import (
    ascii_lower,
    run_reference_sql,
    get_physical_plan,
    table,
    write_corpus,
)
from tests.support.tables import assert_same_rows, select_sorted, collect_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/b" * 50_000

# Each case is a URL and its expected host, path, rule and verdict under the standard rules.
CASES = [
    (
        "http://A.Example.NET/en/1?x=/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://net/#x", "net", "/", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "x://example.com/de/\n://a",
        "example.com",
        "/de/\n://a",
        "example.com/de/",
        "block",
    ),
    ("://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://a.net./", "a.net.", "/", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"x://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
]


def test_sample_matches_reference_sql(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert_same_rows(
        collect_rows(verdicts_df),
        run_reference_sql(sample_dir, "url_verdicts", "pages"),
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop|html",
        get_physical_plan(verdicts_df),
    )


def test_verdicts_match_hand_computed_cases(spark, tmp_path):
    pages_df = table(
        spark, [(n, case[0]) for n, case in enumerate(CASES)], PAGES_SCHEMA
    )
    actual = collect_rows(
        jobs.url_verdicts(spark, write_corpus(tmp_path, pages=pages_df))
    )
    expected = [(n, *case[1:]) for n, case in enumerate(CASES)]
    assert (
        select_sorted(actual, "page_id", "host", "path", "rule", "verdict") == expected
    )
    assert_same_rows(actual, run_reference_sql(tmp_path, "url_verdicts", "pages"))


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_prefix_collisions(
    spark, monkeypatch, prefix_bytes
):
    monkeypatch.setattr(urls, "_PREFIX_BYTES", prefix_bytes)
    rng = random.Random(0)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "C"], k=rng.randint(1, max_length))
        )
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_length)))[
                : rng.randint(0, max_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(500)]
    pages_df = table(
        spark,
        [(n, f"x://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        PAGES_SCHEMA,
    )
    invalid_rules = [("block", None, "/"), (None, "a", "/aaaa"), ("block", "", "")]

    verdicts_df = urls.filter_urls(
        pages_df, table(spark, rules + invalid_rules, urls.RULE_SCHEMA), default="?"
    )

    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                verdict == "block",
                len(rule_host),
                ascii_lower(rule_host) + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        expected.append((n, *max(matching_rules, default=(None, "?"))[-2:]))
    assert (
        select_sorted(collect_rows(verdicts_df), "page_id", "rule", "verdict")
        == expected
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    rules_df = table(spark, [("block", "net", None)] * 2, urls.RULE_SCHEMA)
    pages_df = table(spark, [(None, "x://a.net")] * 2, PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["Host", "row", "winner"], F.lit("mine"))
    )

    actual = collect_rows(urls.filter_urls(pages_df, rules_df))

    expected = [("a.net", "mine", "mine", "block")] * 2
    assert select_sorted(actual, "host", "row", "winner", "verdict") == expected
    assert (
        select_sorted(
            collect_rows(urls.filter_urls(pages_df, rules_df.limit(0))), "verdict"
        )
        == [("allow",)] * 2
    )
    assert collect_rows(urls.filter_urls(pages_df.limit(0), rules_df)) == []
