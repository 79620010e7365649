"""Helpers for comparing results with each other and with reference SQL over the same tables."""

import itertools
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from idlewatch.sources.stored import StoredTable
from idlewatch.statements import get_job_sql, with_shared_ctes

# Plan operators that do not scale: Cartesian products, nested loop joins and row-at-a-time Python UDFs.
_UNSCALABLE = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(data_dir, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs."""
    with connect(data_dir) as connection:
        return connection.execute(with_shared_ctes(sql)).fetchall()


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls. Floats only break ties, since their rounding can vary."""

    def sort_key(row):
        values = [(value is not None, value) for value in row]
        return [
            (True, 0) if isinstance(value[1], float) else value for value in values
        ], values

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert len(actual) == len(expected), (list(unexpected)[:3], list(missing)[:3])
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if type(v) is float else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_matches_sql(df, data_dir, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        type_mapping = {
            "varchar": "string",
            "integer": "int",
            "timestamp": "timestamp_ntz",
        }
        spark_types = [
            type_mapping.get(name, name)
            for name in (str(t).lower() for t in relation.types)
        ]
        assert df.dtypes == list(zip(relation.columns, spark_types))
        expected = relation.fetchall()
    assert_same_rows(collect_tuples(df), expected)
    return len(expected)


def assert_job_matches_sql(spark, job, data_dir, **options) -> int:
    return assert_matches_sql(
        job(spark, str(data_dir), **options), data_dir, get_job_sql(job)
    )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def only_scalable_plans():
    """Fail any collect, checkpoint or write in the block whose plan has an unscalable operator."""

    def with_plan_check(action):
        def wrapper(df, *args, **options):
            assert not _UNSCALABLE.findall(physical_plan(df))
            return action(df, *args, **options)

        return wrapper

    with mock.patch.multiple(
        DataFrame,
        collect=with_plan_check(DataFrame.collect),
        checkpoint=with_plan_check(DataFrame.checkpoint),
        write=property(with_plan_check(DataFrame.write.fget)),
    ):
        yield


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_write(path_suffix: str, after: int = 0):
    """Return a patch that raises ``SimulatedCrash`` on writes to tables matching ``path_suffix``.

    The first ``after`` writes still succeed.
    """
    original_write = StoredTable._write
    attempts = itertools.count()

    def write_or_crash(table, *args):
        if table.path.endswith(path_suffix) and next(attempts) >= after:
            raise SimulatedCrash(path_suffix)
        return original_write(table, *args)

    return mock.patch.object(StoredTable, "_write", write_or_crash)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
