"""Helpers for comparing results with expected rows and with reference SQL run in DuckDB."""

from collections import Counter

import duckdb

from staffspan.definitions import get_definition
from staffspan.sources.schemas import TABLE_SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual_df, expected_df):
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert Counter(actual_df.select(*expected_df.columns).collect()) == Counter(
        expected_df.collect()
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_duckdb(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def diff_against_reference(result_df, query_name, data_dir):
    """Compare ``result_df`` with its reference SQL and return up to five unmatched rows per side."""
    columns = ", ".join(
        f"round({column} + 1e-10, 6)" if dtype == "double" else f'"{column}"'
        for column, dtype in result_df.dtypes
    )
    with connect_duckdb(data_dir) as connection:
        connection.register("computed", result_df.toArrow())
        connection.sql(f"CREATE TABLE defined AS {get_definition(query_name)}")
        assert sorted(connection.sql("FROM defined").columns) == sorted(
            result_df.columns
        )
        unmatched_by_side = {
            left: connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 5"
            ).fetchall()
            for left, right in [("computed", "defined"), ("defined", "computed")]
        }
    return {side: rows for side, rows in unmatched_by_side.items() if rows}
