"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlift.sources.shop import TABLE_SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def millis(text: str) -> int:
    return round(utc(text).timestamp() * 1000)


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_shop(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a shop dataset with the given rows and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: DataFrame) -> pa.Table:
    """Run a DuckDB query on a shop dataset. ``extra_tables`` adds or overrides tables by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS.keys() - extra_tables.keys():
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        for name, df in extra_tables.items():
            connection.register(name, _strip_timezones(df.toArrow()))
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, in any row order and with float tolerance."""
    tables = [
        _strip_timezones(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    assert_rows(tables[0], rows_of(tables[1]))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected``, in any order and with float tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 9) if type(value) is float else value)
        for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
