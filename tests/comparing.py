"""Compare Spark results with their reference SQL definitions as multisets of rows."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake import definitions

# These queries may format their JSON payload freely, so it is normalized before comparison.
FREEFORM_JSON_QUERIES = {
    "page_dump_parse",
    "quarantine_insert_if_absent",
    "quarantine_export_jsonl",
}


def run_sql(snapshot_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_json(text: str) -> str:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def _get_column_values(table: pa.Table, name: str, is_json: bool) -> list:
    column = table[name]
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    values = column.to_pylist()
    if pa.types.is_floating(column.type):
        return [value and float(f"{value:.12g}") for value in values]
    if is_json:
        return [value and _normalize_json(value) for value in values]
    return values


def _to_row_multiset(table: pa.Table, json_column: str | None) -> Counter:
    columns = [
        _get_column_values(table, name, name == json_column)
        for name in table.column_names
    ]
    return Counter(zip(*columns, strict=True))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_definition(
    result_df: DataFrame, query_name: str, snapshot_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the SQL definition of `query_name`."""
    actual = result_df.toArrow()
    expected = run_sql(snapshot_dir, definitions.build_statement(query_name))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    json_column = "payload" if query_name in FREEFORM_JSON_QUERIES else None
    actual = _to_row_multiset(actual, json_column)
    expected = _to_row_multiset(expected, json_column)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (extra or missing), f"extra rows {extra[:3]}, missing rows {missing[:3]}"
