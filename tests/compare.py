"""Helpers for comparing a DataFrame with a DuckDB query result or another DataFrame."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellmeter.sources.layouts import (
    ANOMALIES,
    DAILY_STATS,
    EVENTS,
    MESSAGES,
    METRICS,
    REGIONS,
)

INPUT_TABLES = (EVENTS, MESSAGES, METRICS, DAILY_STATS, ANOMALIES, REGIONS)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    columns = columns or df.columns
    return [
        tuple(record.values())
        for record in collect_records(df.select(*columns), *columns)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for actual_col, expected_col in zip(actual.columns, expected.columns, strict=True):
        mismatch_idx = pc.index(
            _values_match(actual_col, expected_col.cast(actual_col.type)), False
        ).as_py()
        assert (
            mismatch_idx < 0
        ), f"{actual.slice(mismatch_idx, 1).to_pylist()} instead of {expected.slice(mismatch_idx, 1).to_pylist()}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> pa.ChunkedArray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null())
    if pa.types.is_floating(actual.type):
        return pc.and_(
            nulls_match,
            np.isclose(
                actual.to_numpy(),
                expected.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                equal_nan=True,
            ),
        )
    return pc.and_(nulls_match, pc.equal(actual, expected).fill_null(True))
