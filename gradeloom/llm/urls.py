"""URL filtering against allowlists and blocklists of any size, using only DataFrame functions.

Each URL is expanded into *lookup expressions*: the host suffix and path prefix combinations that a
rule could match. These are equi-joined to the rules on a four-byte SHA-256 prefix, and candidate
matches are then verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.columns import ascii_lower, pack_rows, unpack_rows
from gradeloom.operators.joins import join_aggregated

RULE_SCHEMA = "verdict STRING, host STRING, path STRING"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def filter_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The path ends before ``?`` or ``#``.
    If the URL is null or has no ``://``, both are empty and no rule matches.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. A null path is treated as empty, and rules with no host or verdict are
    ignored. The longest rule takes precedence; ties go to block rules, then to the longer host. If
    no rule matches, ``rule`` is null and the verdict is ``default``.

    Regardless of length, a URL expands to at most one expression per distinct (host depth, path
    length) in the rules. Duplicate rows are kept. Other columns are passed through, unless an
    output column of the same name overwrites them.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    join_keys = ["host", "path"]
    parsed = pack_rows(
        pages,
        host=ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH, 2),
    )
    rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).where((F.col("host") != "") & F.isnotnull("verdict"))
    best_matches = (
        _build_lookup_expressions(parsed.select(join_keys).distinct(), rules)
        .join(_build_rule_index(rules), "prefix")
        .where(F.startswith("digest", "rule_digest"))
        .groupBy(join_keys)
        .agg(F.max("precedence").alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    classified = join_aggregated(parsed, best_matches, join_keys, "left").withColumns(
        {"rule": F.col("winner.rule"), "verdict": verdict}
    )
    return unpack_rows(classified, *join_keys, "rule", "verdict")


def _build_lookup_expressions(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each host and path once per applicable rule shape (host depth, path length)."""
    shape = F.struct(
        _host_depth(F.col("host")).alias("depth"), F.length("path").alias("length")
    )
    shapes = rules.agg(F.collect_set(shape)).scalar()
    applicable_shapes = F.filter(
        "shapes",
        lambda x: (x["depth"] <= F.col("host_depth"))
        & (x["length"] <= F.length("path")),
    )
    suffix = F.expr("substring_index(host, '.', -depth)")
    digest = _digest(suffix, F.left("path", "length"))
    return (
        places.withColumns({"shapes": shapes, "host_depth": _host_depth(F.col("host"))})
        .select("host", "path", F.inline(applicable_shapes))
        .select("host", "path", digest.alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, _PREFIX_BYTES))
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    rule = F.concat("host", "path")
    digest = _digest(F.col("host"), F.col("path"))
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return rules.distinct().select(
        F.substring(digest, 1, _PREFIX_BYTES).alias("prefix"),
        digest.alias("rule_digest"),
        precedence.alias("precedence"),
    )


def _host_depth(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _digest(host: Column, path: Column) -> Column:
    # "#" never appears in a host or path, so this delimiter makes the concatenation unambiguous.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))
