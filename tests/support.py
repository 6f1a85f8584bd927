"""Test helpers for building small tables and comparing results."""

import math
import uuid
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurelab.schemas import TABLE_SCHEMAS
from featurelab.sources.tables import create_small_dataframe


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def append_parquet_file(table_dir, table, rows):
    """Append records to a directory as a new Parquet file with the schema of `table`."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    pq.write_table(arrow_table, Path(table_dir) / f"{uuid.uuid4().hex}.parquet")
    return str(table_dir)


def write_tables(data_dir, **tables):
    """Write the given records to a data directory, creating unspecified tables as empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(
            Path(data_dir) / f"{name}.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so materialize the table to avoid predicate pushdown.
            conn.execute(f"CREATE TABLE {name} AS FROM read_parquet('{source}')")
        return conn.sql(statement).to_arrow_table()


def collect_records(table):
    """Return the rows of a DataFrame or Arrow table as dicts."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def tuples(table):
    """Return the rows as tuples, sorted deterministically with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_records(table)), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order can vary.
    """
    actual = collect_records(actual)
    expected = collect_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"unexpected columns {list(actual[0])}"
    for actual_row, expected_row in zip(tuples(actual), tuples(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row):
    """Order by non-float values first so floating-point error cannot misalign two results."""
    exact_key = [
        (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    float_key = [
        (math.isnan(v), 0.0 if math.isnan(v) else float(f"{v:.11g}"))
        for v in row
        if isinstance(v, float)
    ]
    return exact_key, float_key
