"""Batch and streaming readers for the input tables.

A data directory contains one ``<name>.parquet`` per table, either a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, lit, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillwise.sources import files
from tillwise.sources.schemas import (
    EXPORT_HEADERS,
    INPUT_TABLES,
    INT,
    INVOICE_LINES,
    LONG,
    TIMESTAMP,
    OPTIONAL_LINE_COLUMNS,
    require_columns,
)

MICRO_BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema, failing fast on missing columns."""
    df = spark.read.parquet(_resolve_table_path(spark, data_dir, name))
    schema = INPUT_TABLES[name]
    require_columns(name, df.columns, schema.names)
    return df.selectExpr(
        [f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema]
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. Any backlog is processed in size-limited micro-batches."""
    try:
        read_table(spark, data_dir, name)
    except AnalysisException as error:
        # There is no schema to validate until the first file arrives.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # The file source requires a plain path to be a directory, but a glob can also match a single file.
    pattern = files.join_path(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        .parquet(pattern)
    )


def read_invoice_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw ledger from a data directory, or from a path or glob ending in ``.csv``."""
    if str(source).lower().endswith(".csv"):
        return read_ledger_csv(spark, str(source))
    return conform_lines(
        spark.read.parquet(_resolve_table_path(spark, source, "invoice_lines"))
    )


def read_ledger_csv(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read large CSV files that share a header, using parallel input splits.

    If ``encoding`` is omitted, an extra scan detects it: UTF-8 if every line is valid UTF-8,
    otherwise ISO-8859-1. For many small files with varying formats, see ``csv_exports``.
    """
    if encoding is None:
        is_utf8 = spark.read.text(path).where(~is_valid_utf8("value")).isEmpty()
        encoding = "UTF-8" if is_utf8 else "ISO-8859-1"
    return conform_lines(
        spark.read.csv(
            path, header=True, encoding=encoding, escape='"', enforceSchema=False
        )
    )


def conform_lines(raw_df: DataFrame) -> DataFrame:
    """Conform invoice lines to the declared schema.

    Column names may have surrounding whitespace or use the export header names. Values that cannot
    be cast become null, to be counted and filtered out during cleaning.
    """
    header_to_column = {header: name for name, header in EXPORT_HEADERS.items()}
    renamed_df = raw_df.toDF(
        *[
            header_to_column.get(column.strip(), column.strip())
            for column in raw_df.columns
        ]
    )
    required = [
        name for name in INVOICE_LINES.names if name not in OPTIONAL_LINE_COLUMNS
    ]
    require_columns("invoice_lines", renamed_df.columns, required)
    source_types = dict(renamed_df.dtypes)
    return renamed_df.select(
        [
            _cast_column(field, source_types.get(field.name)).alias(field.name)
            for field in INVOICE_LINES
        ]
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of parameters or summary metrics whose size is known to the optimizer."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = files.join_path(data_dir, f"{name}.parquet")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The input table {path} does not exist")
    return path


def _cast_column(field: StructField, source_type: str | None) -> Column:
    if source_type is None:
        return lit(OPTIONAL_LINE_COLUMNS[field.name]).cast(field.dataType)
    value = col(field.name)
    if source_type == field.dataType.simpleString():
        return value
    if source_type == "string" and field.dataType in (INT, LONG):
        value = regexp_replace(value, r"\.\d*\s*$", "")
    if source_type == "string" and field.dataType == TIMESTAMP:
        # Spreadsheets export dates as month/day/year.
        value = regexp_replace(value, r"^(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2")
    return value.try_cast(field.dataType)
