"""Fuzzy-match mistyped submitter emails against the roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.text import normalize_email
from gradeloom.operators.joins import semi_join
from gradeloom.operators.keys import COURSE_KEY, PERSON_KEY
from gradeloom.workspace import materialize

# Segments per string: a few to prefilter the roster, then one per character of any realistic email.
# Longer strings get longer segments, which bounds the row count without losing matches.
_COARSE_PARTS = 4
_FINE_PARTS = 256

_BLOCKING_KEY = [*COURSE_KEY, "length", "start", "outline"]


def suggest_emails(attempts: DataFrame, roster: DataFrame) -> DataFrame:
    """Find all roster emails within edit distance 1 of each submitter email not on the roster.

    Case and surrounding spaces are ignored. A single edit affects only one segment of a string, so
    a match always shares an ``outline`` (the prefix and suffix around one segment) with the
    unmatched email. Blocking on it allows an equi-join instead of comparing all pairs in a course.
    """
    emails = materialize(
        roster.select(*PERSON_KEY, F.lit(True).alias("known"))
        .union(attempts.select(*PERSON_KEY, F.lit(False)))
        .where(F.isnotnull("email"))
        .groupBy(PERSON_KEY)
        .agg(
            F.max("known").alias("known"),
            normalize_email(F.col("email")).alias("folded"),
        )
    )
    unmatched = emails.where(~F.col("known")).select(*PERSON_KEY, "folded")
    roster_emails = emails.where("known").select(*PERSON_KEY, "folded")
    prefiltered = semi_join(
        _explode_email_segments(roster_emails, _COARSE_PARTS, slack=1),
        _explode_email_segments(unmatched, _COARSE_PARTS),
        _BLOCKING_KEY,
    )
    candidates = _explode_email_segments(
        prefiltered.select(roster_emails.columns).distinct(), _FINE_PARTS, slack=1
    )
    # Spark underestimates the size of the exploded rows, so hint a merge join to avoid a broadcast.
    matches = (
        candidates.withColumnsRenamed({"email": "roster_email", "part": "roster_part"})
        .join(
            _explode_email_segments(unmatched, _FINE_PARTS).hint("merge"), _BLOCKING_KEY
        )
        .groupBy(*PERSON_KEY, "roster_email")
        .agg(F.min(F.levenshtein("part", "roster_part", threshold=1)).alias("distance"))
        .where(F.col("distance") >= 0)
    )
    return unmatched.select(PERSON_KEY).join(matches, PERSON_KEY, "left")


def get_unambiguous_corrections(suggestions: DataFrame) -> DataFrame:
    """Return the correction (``meant``) for each unmatched email with a unique closest match."""
    return (
        suggestions.where(F.isnotnull("distance"))
        .groupBy(*PERSON_KEY, "distance")
        .agg(F.when(F.count("*") == 1, F.max("roster_email")).alias("meant"))
        .groupBy(PERSON_KEY)
        .agg(F.min_by("meant", "distance").alias("meant"))
        .where(F.isnotnull("meant"))
    )


def append_corrected_attempts(attempts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Append a copy of each attempt that has a correction, using the corrected email.

    ``as_typed`` and ``as_meant`` flag the rows of the original and corrected logs, respectively.
    """
    corrected_email = F.col("meant")
    is_copy = F.col("is_copy")
    copy_flags = F.when(corrected_email.isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return (
        attempts.join(corrections, PERSON_KEY, "left")
        .withColumn("is_copy", F.explode(copy_flags))
        .withColumn("email", F.when(is_copy, corrected_email).otherwise(F.col("email")))
        .withColumns(
            {"as_typed": ~is_copy, "as_meant": is_copy | corrected_email.isNull()}
        )
        .drop("meant", "is_copy")
    )


def _explode_email_segments(
    emails: DataFrame, num_segments: int, slack: int = 0
) -> DataFrame:
    """Explode each normalized email into one row per segment (``part``) with its ``outline``.

    Segment boundaries are computed for every ``length`` within ``slack`` of the actual length. The
    segment grows or shrinks by the difference.
    """
    email = F.col("folded")
    length = F.col("length")
    start = F.col("start")
    zero = F.lit(0)
    lengths = F.sequence(
        F.greatest(F.length(email) - slack, zero), F.length(email) + slack
    )
    stride = F.greatest(F.ceil(length / num_segments).cast("int"), F.lit(1))
    suffix_length = F.greatest(length - start - stride, zero)
    return (
        emails.withColumn("length", F.explode(lengths))
        .withColumn(
            "start", F.explode(F.sequence(zero, F.greatest(length - 1, zero), stride))
        )
        .withColumn(
            "outline", F.concat(F.left(email, start), F.right(email, suffix_length))
        )
        .withColumn(
            "part",
            F.substring(email, start + 1, F.length(email) - start - suffix_length),
        )
    )
