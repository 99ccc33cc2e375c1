"""Helpers for building small test inputs and comparing results."""

import re
import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.operators.classifiers import ModelSettings
from tillwise.sources.schemas import INPUT_TABLES
from tillwise.statements import build_statement

# For job integration tests. Model quality is tested with the default settings.
SMALL_MODEL_SETTINGS = ModelSettings(
    max_iterations=10, tree_depth=4, forest_trees=5, forest_depth=4
)
SLOW_PLAN_NODE_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def make_invoice_line(**overrides):
    """Return a synthetic invoice line with valid defaults and the given field overrides."""
    return {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "Mug",
        "quantity": 1,
        "invoice_date": datetime(2024, 1, 1, 12),
        "unit_price": 2.0,
        "customer_id": 1,
        "country": "France",
    } | overrides


def create_arrow_table(table_name, rows):
    """Create an Arrow table from row dictionaries, using the named input table's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from row dictionaries, using the named input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_table(data_dir, table_name, rows):
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def run_reference_sql(statement_name, data_dir):
    """Run the named SQL statement in DuckDB against ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(build_statement(statement_name)).to_arrow_table()


def get_formatted_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order, with 1e-9 float tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{actual_row} should be {expected_row}"


def compute_cosine_matrix(entries_pdf, vector_col, axis_col):
    """Compute the pairwise cosine similarity matrix from a pandas DataFrame of sparse entries, with a zero diagonal."""
    dense = entries_pdf.pivot(
        index=vector_col, columns=axis_col, values="quantity"
    ).fillna(0)
    normalized = dense.div(np.linalg.norm(dense, axis=1), axis=0)
    return (normalized @ normalized.T).mask(np.eye(len(normalized), dtype=bool), 0.0)
