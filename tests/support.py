"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources.schemas import SCHEMAS


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing keys become null. Dates and decimals may be strings."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE shape ({schema.replace('timestamp_ntz', 'timestamp')})"
        )
        fields = conn.table("shape").to_arrow_table().schema
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            field.name: pa.array([r.get(field.name) for r in records]).cast(field.type)
            for field in fields
        }
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_all_tables(data_dir, tables):
    return write_tables(data_dir, **{name: tables.get(name, []) for name in SCHEMAS})


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def collect_sorted_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    rows = zip(
        *(column.to_pylist() for column in _as_arrow(result).columns), strict=True
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_result(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = _as_arrow(actual)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
