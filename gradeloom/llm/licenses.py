"""License text detection by diagonal voting, using only built-in DataFrame functions.

Each word n-gram in a text is hashed and joined to its positions in the templates. A match votes for
a *diagonal*: its position in the text minus its position in the template. A verbatim copy puts all
votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.llm.columns import ascii_lower, create_literal_df, ngrams, split_words
from gradeloom.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Broadcast the templates up to this total character count; above it, Spark picks the join strategy.
MAX_BROADCAST_CHARS = 2_000_000

_DOCUMENT_COLUMNS = ["id", "text_hash", "n_words"]
_TEMPLATE_COLUMNS = ["template", "label", "min_score", "template_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_drift: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words`` and the ``spans`` that match a template.

    A span contains ``first_word`` and ``last_word`` (zero-based), the ``template`` index, the
    ``label``, a ``score`` and a ``verbatim`` flag. The score is the number of matched template
    words divided by the template length or span length, whichever is greater. Up to ``max_drift``
    words may be inserted or deleted at any one position. Spans are sorted and may overlap.

    Texts are scanned in full, and null is treated as empty. Rows are deduplicated by id and text,
    with a null id treated like any other value. Other columns are ignored. Each template must have
    at least ``gram_words`` words.
    """
    text = F.col(text_col)
    keyed_docs = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text
    )
    doc_ngrams = _explode_ngrams(keyed_docs.toDF("id", "text_hash", "text"), gram_words)
    index = _build_template_index(docs.sparkSession, templates, gram_words)
    # Always keep each text's first n-gram, so unmatched documents are returned in the same pass.
    is_match = F.col("gram") == F.col("template_gram")
    votes = doc_ngrams.join(index, "hash", "left").where(
        is_match | (F.zeroifnull("place") == 0)
    )
    diagonal = (F.col("place") - F.col("template_place")).cast("long").alias("diagonal")
    diagonals = votes.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, diagonal).agg(
        F.collect_set(F.when(is_match, F.col("template_place"))).alias("voters")
    )
    spans = _merge_nearby_diagonals(
        diagonals.repartition(*_DOCUMENT_COLUMNS), gram_words, max_drift
    )
    return (
        spans.groupBy(_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list(_verified_span(gram_words))).alias("spans"))
        .select(F.col("id").alias(id_col), "n_words", "spans")
    )


def _explode_ngrams(df: DataFrame, gram_words: int) -> DataFrame:
    """Explode ``text`` into one row per word n-gram, or one null n-gram if it has no words."""
    tokenized = df.withColumn(
        "words", split_words(ascii_lower(F.col("text")), WORD_PATTERN)
    )
    with_counts = tokenized.withColumn("n_words", F.size("words").cast("long"))
    ngram_cols = F.posexplode_outer(ngrams(F.col("words"), gram_words)).alias(
        "place", "gram"
    )
    exploded = with_counts.select(*df.drop("text").columns, "n_words", ngram_cols)
    return exploded.withColumn("hash", F.xxhash64("gram"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    rows = [(idx, *template) for idx, template in enumerate(templates)]
    schema = "template INT, label STRING, text STRING, min_score DOUBLE"
    too_short_error = F.raise_error(f"every template needs at least {gram_words} words")
    index = _explode_ngrams(create_literal_df(spark, rows, schema), gram_words).select(
        "hash",
        "template",
        "label",
        "min_score",
        F.when(F.col("n_words") < gram_words, too_short_error)
        .otherwise(F.col("n_words"))
        .alias("template_words"),
        F.col("place").alias("template_place"),
        F.col("gram").alias("template_gram"),
    )
    can_broadcast = (
        sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARS
    )
    return F.broadcast(index) if can_broadcast else index


def _merge_nearby_diagonals(
    diagonals: DataFrame, gram_words: int, max_drift: int
) -> DataFrame:
    """Merge nearby diagonals into spans. A verbatim match always forms its own span."""
    diagonal = F.col("diagonal")
    verbatim = F.col("verbatim")
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(diagonal)
    within_drift = diagonal - F.lag(diagonal).over(window) <= max_drift
    continues_span = within_drift & ~verbatim & ~F.lag(verbatim).over(window)
    n_template_ngrams = F.col("template_words") - gram_words + 1
    return (
        diagonals.withColumn("verbatim", F.size("voters") == n_template_ngrams)
        .withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span_no", F.sum("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "span_no")
        .agg(
            F.min(diagonal + F.array_min("voters")).alias("first_word"),
            F.max(diagonal + F.array_max("voters") + gram_words - 1).alias("last_word"),
            F.flatten(F.collect_list("voters")).alias("voters"),
            F.max(verbatim).alias("verbatim"),
        )
    )


def _verified_span(gram_words: int) -> Column:
    """Return a merged span as a struct if it meets its template's ``min_score``, otherwise null."""
    matched = F.flatten(
        F.transform("voters", lambda pos: F.sequence(pos, pos + gram_words - 1))
    )
    length = F.greatest("template_words", F.col("last_word") - F.col("first_word") + 1)
    score = F.size(F.array_distinct(matched)) / length
    min_score = F.col("min_score")
    fields = (
        "first_word",
        "last_word",
        "template",
        "label",
        score.alias("score"),
        "verbatim",
    )
    return F.when(
        F.col("verbatim") | ((min_score < 1) & (score >= min_score)), F.struct(*fields)
    )
