"""Helpers for comparing query results against DuckDB and listing report output files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from twofold.sources.reports import ReportStore


def run_duckdb_query(sql, data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return pa.table(connection.sql(sql))


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, tolerance, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def list_report_files(spark, out_dir, report_name):
    """Return the data files in the current version of a report."""
    folders = ReportStore(spark, str(out_dir)).current_folders(report_name)
    return sorted(file for folder in folders for file in Path(folder).glob("part-*"))
