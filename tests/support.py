"""Test helpers for writing source tables and comparing results."""

from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextshelf.definitions import load_sql_definition
from nextshelf.sources.folders import Journal
from nextshelf.sources.schemas import SCHEMAS

WAREHOUSE_SCHEMAS = {
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp",
    "customer": "c_custkey bigint, c_nationkey int",
    "part": "p_partkey bigint, p_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def arrow_schema(table_name):
    ddl = (SCHEMAS | WAREHOUSE_SCHEMAS)[table_name].replace(
        "timestamp_ntz", "timestamp"
    )
    ddl = ddl.replace("array<struct<", "struct(").replace(">>", ")[]").replace(":", "")
    return (
        duckdb.connect().sql(f"CREATE TABLE t ({ddl}); FROM t").to_arrow_table().schema
    )


def write_table(path, table_name, rows):
    """Write dicts to Parquet. Missing fields are null; dates and timestamps accept strings, decimals accept floats."""
    schema = arrow_schema(table_name)

    def cast_value(column, value):
        data_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(folder, **tables):
    """Write all source tables to `folder`. Tables that are not provided are written empty."""
    for name in SCHEMAS | WAREHOUSE_SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_duckdb_query(source, sql):
    """Run SQL in DuckDB over the tables in a source folder and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def query_reference_rows(source, definition, select="*", clauses=""):
    """Return the rows of a reference SQL definition, with an optional projection and trailing clauses."""
    return run_duckdb_query(
        source, f"SELECT {select} FROM ({load_sql_definition(definition)}) {clauses}"
    )[1]


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows_equal(df, expected):
    """Assert that a DataFrame has the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df, source, sql):
    columns, expected = run_duckdb_query(source, sql)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def assert_matches_definition(df, source, definition):
    assert_matches_sql(df, source, load_sql_definition(definition))


def get_file_mtimes(path):
    """Return the modification time of every file under `path`, for verifying that nothing was written."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


@contextmanager
def stopping_before_commit(table, skip=0):
    """Inject and expect a crash after the data files of `table` are written but before they are committed.

    The first `skip` commits to the table succeed.
    """
    original_add, calls = Journal.add, []

    def add_or_raise(journal, record):
        if table in Path(journal.folder.path).parts[-2:]:
            calls.append(record)
            if len(calls) > skip:
                raise Stopped("Stopped")
        original_add(journal, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped"
    ):
        patch.setattr(Journal, "add", add_or_raise)
        yield
