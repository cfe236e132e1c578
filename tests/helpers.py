"""Helpers for building small test tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from weatherframe.plans import sql
from weatherframe.sources.tables import SCHEMAS, table_path
from weatherframe.storage.folders import Folder

BASE_TIME = datetime(2026, 3, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(hours=0, seconds=0):
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(hours=hours, seconds=seconds)


def _to_arrow_table(schema, rows):
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a table name or DDL string; missing values become null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def append_input_file(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet file in its directory."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def overwrite_input_table(data_dir, table_name, rows):
    """Write an input table as a single Parquet file, overwriting any existing file."""
    pq.write_table(
        _to_arrow_table(table_name, rows), table_path(str(data_dir), table_name)
    )


def write_tables(data_dir, **tables):
    """Write every input table as up to three Parquet files and return the data directory."""
    for table_name in SCHEMAS:
        rows = tables.get(table_name, [])
        for part in range(min(3, len(rows)) or 1):
            append_input_file(data_dir, table_name, rows[part::3])
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_reference_sql(data_dir, query_name):
    """Run one of the library's SQL statements in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(table_path(data_dir, table_name))
            )
        result = connection.execute(sql.build_statement(query_name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return (
            left == right
            or len(left) == len(right)
            and all(map(_is_close, left, right))
        )
    return type(left) is type(right) and left == right


def _sort_key(row):
    scalars = [value for value in row.values() if not isinstance(value, (list, dict))]
    non_floats = [str(value) for value in scalars if not isinstance(value, float)]
    return non_floats, [value for value in scalars if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that rows and columns match, ignoring row order and with a tolerance for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n found: {actual_row}\nwanted: {expected_row}"


def reference_distance_km(lat_a, lon_a, lat_b, lon_b):
    """Compute the great-circle distance in km from the chord length, using a 6,371 km radius."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(lat_a, lon_a), to_unit_vector(lat_b, lon_b))
    return 2 * 6371 * math.asin(min(1, chord / 2))


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_after_writes(n_writes):
    """Return a context manager that crashes a job after ``n_writes`` table writes.

    The crash occurs just after the last write is published, before the job can record its progress.
    """
    original_publish = Folder.publish
    write_counter = count(1)

    def publish_then_crash(folder, staging_path, name):
        original_publish(folder, staging_path, name)
        if next(write_counter) == n_writes:
            raise SimulatedCrash

    return patch.object(Folder, "publish", publish_then_crash)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
