"""Helpers for building small test corpora. All text, languages and toxic words are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.definitions import sql_definition

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "aa": "ka ki ku ta to mi na no ra ri sa shi".split(),
    "bb": "sch ein ung ber ver ach lich keit der zu pf ü".split(),
    "cc": "ou eau que ment é ai on le eux tre oi pa".split(),
}
TOXIC_WORDS = ("grumbo", "snarfle", "wretchet")


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(
    rng: random.Random, text: str, num_replacements: int, vocabulary=None
) -> str:
    """Replace random words in ``text`` with words from ``vocabulary``, or else random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = (
            rng.choice(vocabulary) if vocabulary else f"x{rng.randrange(10**9)}"
        )
    return " ".join(words)


def table(spark, records: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [dict(zip(arrow_schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))


def make_documents_df(spark, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def write_corpus(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, query_name: str, table_name: str) -> list[dict]:
    """Run the named reference query against one table in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        result = connection.sql(sql_definition(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_reference_components(ids, edges) -> dict:
    """Map each ID to the minimum ID in its connected component using label propagation."""
    labels = {node: node for node in ids}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
