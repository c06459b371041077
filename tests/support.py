"""Test helpers for building small DataFrames, simulating job failures and comparing results."""

import gzip
import json
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from starloom import schemas
from starloom.functions.times import END_OF_TIME
from starloom.session import create_local_dataframe
from starloom.sources.table import Table

START = datetime(2025, 1, 1)

_SQL_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def at(hours=0, minutes=0, seconds=0):
    """Return the timestamp at the given offset from the start of 2025."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def january_date(day):
    return date(2025, 1, day)


def table(spark, schema, records, **defaults):
    """Create a DataFrame from dicts, filling omitted columns with their default or null."""
    return create_local_dataframe(
        spark,
        [list(map({**defaults, **record}.get, schema.names)) for record in records],
        schema,
    )


def make_staged_events(spark, records, **defaults):
    """Create staged events, generating a unique ``event_id`` for each record that omits it."""
    records_with_ids = [
        {"event_id": f"auto{index}", **record} for index, record in enumerate(records)
    ]
    return table(
        spark,
        schemas.STAGED_EVENTS,
        records_with_ids,
        file_date=january_date(1),
        **defaults,
    )


def facts(spark, records, **defaults):
    """Create fact rows with generated IDs and a ``date_key`` derived from ``event_timestamp``."""

    def add_default_keys(index, record):
        timestamp = record.get("event_timestamp")
        return {
            "event_id": f"fact{index}",
            "date_key": timestamp and int(f"{timestamp:%Y%m%d}"),
            **record,
        }

    return table(
        spark,
        schemas.FACT_EVENTS,
        [add_default_keys(*entry) for entry in enumerate(records)],
        **defaults,
    )


def make_repo_versions(spark, *versions):
    """Create a repository dimension from (key, id, name, start, end) tuples. A version without an end is current."""
    return create_local_dataframe(
        spark,
        [(*fields, end or END_OF_TIME, end is None) for *fields, end in versions],
        schemas.DIM_REPO,
    )


def rows(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def as_multiset(*tuples):
    """Build a multiset of expected rows for comparison with :func:`rows`."""
    return Counter(tuples)


def values(df, column):
    """Collect a column's values in ascending order, nulls last."""
    return sorted((value for (value,) in df.select(column).collect()), key=nulls_last)


def nulls_last(value):
    return value is None, value


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def plans_written():
    """Capture the physical plan of every DataFrame written in this context, including intermediate results."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def count_column_scans(column, plans):
    """Count the file scans that read ``column`` across the given plans."""
    return sum(len(re.findall(rf"ReadSchema: .*[<,]{column}:", plan)) for plan in plans)


def find_connected_components(edges):
    """Return the connected components of a graph as sets of nodes."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def write_landing_file(landing, name, *lines):
    """Write a gzipped hourly file to a landing zone. Non-string lines are serialized as JSON."""
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    path = Path(landing.path) / f"{name}.json.gz"
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    return path


@contextmanager
def crash_before_publishing(table_name):
    """Simulate a job failure after a table's new rows are written but before they are published."""
    original_version_with = Table.version_with

    def fail_on_target_table(self, *args, **kwargs):
        if self.name == table_name:
            raise InterruptedError("stopped on purpose")
        return original_version_with(self, *args, **kwargs)

    with mock.patch.object(Table, "version_with", fail_on_target_table), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def run_sql(data_dir, sql):
    """Run DuckDB SQL over a snapshot's tables."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the schema and rows match the SQL result. Payloads are compared as JSON, floats with a tolerance."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SQL_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types, strict=True)
    ), df.dtypes
    (actual_rows, actual_floats), (expected_rows, expected_floats) = (
        _normalize_for_comparison(records, df.columns)
        for records in (df.collect(), expected.fetchall())
    )
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9)


def _normalize_for_comparison(records, columns):
    def normalize_value(column, value):
        if column == "payload_json" and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return float if isinstance(value, float) else value

    normalized = sorted(
        (
            repr(tuple(map(normalize_value, columns, row))),
            [value for value in row if isinstance(value, float)],
        )
        for row in records
    )
    return [row_repr for row_repr, _ in normalized], [
        number for _, floats in normalized for number in floats
    ]


def corrupt_data_files(directories):
    """Corrupt the data files in the given directories so that any job reading one fails."""
    files = [
        file for directory in directories for file in Path(directory).glob("part-*")
    ]
    assert files
    for file in files:
        # Simulate corruption by overwriting the Parquet data with zero bytes.
        file.write_bytes(bytes(file.stat().st_size))
