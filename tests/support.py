"""Helpers for writing test tables, reading job outputs and comparing rows."""

import csv
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callgauge.sources.schemas import TABLES

# DuckDB reference queries that define the expected output of some jobs, stored alongside those jobs.
SQL_STATEMENTS = {
    path.stem: path.read_text()
    for path in sorted(Path(files("callgauge")).glob("*/sql/*.sql"))
}


class DataFolder:
    """A directory of Parquet tables whose rows are also available in memory as `folder[table]`."""

    def __init__(self, root: Path, **tables):
        self.path = str(root)
        self.rows = defaultdict(list)
        for table, rows in tables.items():
            self.add_file(table, rows)

    def add_file(self, table, rows):
        """Append rows to a table as a new Parquet part file."""
        table_dir = Path(self.path) / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLES[table]))
        )
        pq.write_table(
            arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
        self.rows[table] += arrow_table.to_pylist()

    def __getitem__(self, table):
        return self.rows[table]

    def stated(self, job_name):
        """Run a job's DuckDB reference query against these tables and return the rows as dicts."""
        with duckdb.connect() as connection:
            for table in self.rows:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{self.path}/{table}.parquet/*.parquet'"
                )
            result = connection.sql(SQL_STATEMENTS[job_name])
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def create_small_df(spark, rows, schema):
    """Create a DataFrame from in-memory rows and a DDL schema string."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def timestamp_at(minutes):
    """Return the timestamp `minutes` minutes after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def group_by_key(rows, key_func):
    """Group rows by key, preserving their input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def deduplicate_rows(rows, id_column):
    """Deduplicate rows by `id_column`, keeping the last occurrence."""
    return list({row[id_column]: row for row in rows}.values())


def collect_dicts(table: DataFrame):
    """Collect a DataFrame as a list of dicts."""
    return table.toArrow().to_pylist()


def has_python_step(table: DataFrame) -> bool:
    """Return whether the physical plan has a Python operator. Fails if a checkpoint hides part of the plan."""
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan
    return bool(re.search("Python|Pandas|Arrow", plan))


def _normalize_value(value):
    if isinstance(value, (dict, list, tuple)):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return repr([_sort_key(item) for item in value])
    return "" if isinstance(value, float) or value is None else repr(value)


def _is_close(left, right, tolerance):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within `tolerance`. `expected` must not be empty."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert expected, "the test expects no rows, so it shows nothing"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def get_latest_version_dir(root) -> Path:
    """Return the latest version directory under a job's output root."""
    return max(Path(root).glob("v*-*"))


def _list_part_files(path):
    return sorted(Path(path).rglob("part-*"))


def read_lines(path):
    """Read the lines of all part files under a path, in order."""
    return [
        line
        for part_file in _list_part_files(path)
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def read_jsonl(path):
    """Read the records of all JSON Lines part files under a path, in order."""
    return [json.loads(line) for line in read_lines(path)]


def read_csv(path):
    """Read the rows of all CSV part files under a path, in order."""
    return [
        row
        for part_file in _list_part_files(path)
        for row in csv.DictReader(part_file.read_text().splitlines(keepends=True))
    ]


def write_jsonl(path, rows):
    """Write rows to a single JSON Lines file."""
    Path(path).write_text(
        "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    )
