"""Shared test helpers: input builders, plain-Python reference implementations and assertions."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from staycast.runtime import create_local_df
from staycast.schemas import TABLE_SCHEMAS
from staycast.sources.tables import table_path


def collect_records(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def read_table_records(tables_dir, table_name):
    return pq.read_table(table_path(tables_dir, table_name)).to_pylist()


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the schema of the given input table."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def override_tables(tables_dir, output_dir, **overrides):
    """Write the given DataFrames to `output_dir`, symlink the other tables from `tables_dir` and return the path."""
    output_dir.mkdir(exist_ok=True)
    for table_name, df in overrides.items():
        df.write.parquet(table_path(str(output_dir), table_name))
    for table in Path(tables_dir).iterdir():
        if table.stem not in overrides:
            (output_dir / table.name).symlink_to(table)
    return str(output_dir)


def make_listing(listing_id, scrape_id=1, **overrides):
    """Build a synthetic raw listing that passes cleaning unless `overrides` make it invalid."""
    defaults = {
        "city": "Lakeside",
        "price": "$10.00",
        "host_name": "Host",
        "picture_url": "picture",
    }
    return {"id": listing_id, "scrape_id": scrape_id, **defaults, **overrides}


def create_listing_files_df(spark, csv_by_file_id):
    """Create a `listing_files` DataFrame from a mapping of file ID to CSV text."""
    rows = [
        {"file_id": file_id, "city": "Lakeside", "csv_text": text}
        for file_id, text in csv_by_file_id.items()
    ]
    return create_input_df(spark, "listing_files", rows)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, method, when=lambda *args: True):
    """Patch `owner.method` to fail when its arguments satisfy `when`, and assert that the block raises that failure."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise SimulatedJobFailure("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql(sql, tables_dir):
    """Run `sql` in DuckDB against the tables in `tables_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(tables_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, tables_dir):
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.column_names == expected.column_names
    assert_same_records(actual.to_pylist(), expected.to_pylist())


def assert_same_records(actual, expected):
    """Assert that the records are equal as multisets, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _is_close(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def _sort_key(record):
    values = [record[name] for name in sorted(record)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [value for value in values if isinstance(value, float)]


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right
