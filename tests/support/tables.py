"""Helpers for writing input tables and comparing results against reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gradeloom import read_table
from gradeloom.definitions import sql_definition
from gradeloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def add_parquet_file(folder, table_name: str, records: list[dict]) -> None:
    """Append one Parquet file to a table. Columns missing from a record are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / file_name)


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all input tables and return their folder. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        add_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_duckdb_query(data_dir, sql_definition(name))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_stored_rows(spark, path) -> list[dict]:
    return collect_rows(read_table(spark, str(path)))


def select_sorted(records: list[dict], *columns: str) -> list[tuple]:
    """Return the selected columns as sorted tuples, nulls first."""
    projected = (tuple(record[column] for column in columns) for record in records)
    return sorted(
        projected, key=lambda values: [(value is not None, value) for value in values]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""

    def sort_key(record: dict) -> tuple[str, str]:
        exact_values = [
            value for value in record.values() if not isinstance(value, float)
        ]
        rounded_floats = [
            round(value, 6) + 0.0
            for value in record.values()
            if isinstance(value, float)
        ]
        return repr(exact_values), repr(rounded_floats)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
