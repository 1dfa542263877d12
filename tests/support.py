"""Test helpers for building small input tables and comparing results."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from runrate.catalog import JOBS
from runrate.sources.folders import Folder
from runrate.sources.schemas import TABLES

# Simulate large-scale execution on small inputs: disable broadcasts and split skewed partitions.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ISO_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples in schema order. Dates may be ISO strings."""
    columns = {}
    for position, (column, data_type) in enumerate(TABLES[name].columns.items()):
        parse = _ISO_PARSERS.get(data_type, str)
        raw_values = (row[position] for row in rows)
        values = [
            parse(value) if isinstance(value, str) else value for value in raw_values
        ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark, name, rows):
    """Build a DataFrame from tuples in schema order."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].ddl)


def write_tables(output_dir, **tables):
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def subscription(
    account,
    start_date,
    cancel_date=None,
    mrr=100.0,
    plan="team",
    seats=None,
    units=None,
):
    return (account, plan, start_date, cancel_date, seats, units, mrr)


def event(timestamp, name, account="A", user="U"):
    return (timestamp, account, user, name)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with dates and timestamps as ISO strings."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(value.isoformat() if isinstance(value, date) else value for value in row)
        for row in _sorted_rows(table)
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query against an extract's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def get_reference_sql(job_name):
    """Return the SQL that defines a job's expected result, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def assert_matches_sql(result_df, data_dir, job_name):
    assert_same_table(
        result_df.toArrow(), run_sql(data_dir, get_reference_sql(job_name))
    )


def assert_same_table(actual, expected, tolerance=1e-11):
    """Assert equal columns, types and rows, ignoring row order and float error within tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
            ), (actual_row, expected_row)


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def plan_of(rows):
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def get_physical_operators(rows):
    """Return the operator names in a DataFrame's physical plan."""
    return re.findall(r"^\(\d+\) (\w+)", plan_of(rows), re.MULTILINE)


@contextmanager
def recorded_writes():
    """Yield a list that records every DataFrame staged or published within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(table):
    """Inject a failure between writing and committing a table, and assert the block raises it."""
    original_create_text = Folder.create_text

    def fail_for_table(folder, name, text):
        if folder.location.endswith(f"/{table}"):
            raise OSError("simulated stop")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", fail_for_table):
        with pytest.raises(Exception, match="simulated stop"):
            yield
