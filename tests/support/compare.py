"""Order-insensitive row comparisons, with a tolerance for differences caused by floating-point summation order."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.schemas import TABLES
from ledgerloom.sources.tables import table_path


def to_tuples(result):
    """Convert a DataFrame or an iterable of rows to a list of tuples."""
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _sort_key(row):
    rounded_floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return (
        repr([0.0 if isinstance(value, float) else value for value in row]),
        rounded_floats,
    )


def _is_close(first, second):
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_same_rows(actual, expected):
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns and rows match the result of running the SQL in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        assert_same_rows(df, cursor.fetchall())


def check_concurrently(check, cases):
    """Run a check on cases concurrently. Spark is mostly idle on tiny inputs, so this takes little longer than one case."""
    with ThreadPoolExecutor(4) as pool:
        for case, future in [(case, pool.submit(check, case)) for case in cases]:
            if error := future.exception():
                error.add_note(f"case: {case}")
                raise error


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
