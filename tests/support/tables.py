"""Helpers for writing small source tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quitanda.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {"STRING": pa.string(), "TIMESTAMP": pa.timestamp("us", "UTC")}


def add_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically append a Parquet file to a table. Columns missing from a row are written as null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_shop(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables, leaving any that are not provided empty."""
    for table in TABLE_SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def run_duckdb_query(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query with the source tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 9) if isinstance(value, float) else value for value in row)
    return [
        (value is not None, _sort_key(value) if isinstance(value, list) else value)
        for value in rounded
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalise_value, table[column].to_pylist())
        for column in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def get_single_row(result: DataFrame) -> dict:
    (row,) = result.collect()
    return row.asDict()


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def _type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else "list" if pa.types.is_list(data_type) else str(data_type)
    )


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows (including duplicates), ignoring order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_types, expected_types = (
        {field.name: _type_name(field.type) for field in t.schema}
        for t in (actual, expected)
    )
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    for row, expected_row in zip(
        rows(actual, *actual_types), rows(expected, *actual_types)
    ):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
