"""Manage the named tables and reports in a job's output directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, count, lit
from pyspark.sql.types import StructType

from tillwise.session import run_concurrently
from tillwise.sources import csv_tables, files, scratch
from tillwise.sources.schemas import require_columns

logger = logging.getLogger(__name__)


class MissingOutputError(FileNotFoundError):
    """Raised when a required upstream table or model is missing or incomplete."""


class Store:
    """A directory of named Parquet tables, with CSV copies of the small ones under ``reports/``.

    Writing to an existing name overwrites only that table. If no directory is given, tables are
    written to scratch space and kept until the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else scratch.new_app_path(spark, "output")

    @classmethod
    def around(cls, spark: SparkSession, path: str) -> tuple[Store, str]:
        """Split a table or model path into its parent store and its name."""
        folder, _, name = str(path).rstrip("/").rpartition("/")
        return cls(spark, folder or "."), name

    def path(self, *parts: str) -> str:
        """Return a path under the store's directory."""
        return files.join_path(self.folder, *parts)

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return files.exists(self.spark, self.path(name, "_SUCCESS"))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and read it back. Empty DataFrames are written too."""
        if scratch.is_stored_at(df, self.path(name)):
            # Overwriting would delete the source files before Spark reads them.
            return df
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.path(name), partitionBy=list(partition_by) or None)
        logger.info("Wrote %s", self.path(name))
        return scratch.read_stored(self.spark, self.path(name), df.schema)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        tasks = [
            lambda name=name: self.write(name, builders[name]()) for name in builders
        ]
        return dict(zip(builders, run_concurrently(self.spark, *tasks), strict=True))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name), partitionBy=list(partition_by))

    def write_report(
        self, name: str, df: DataFrame, decimals: int | None = None
    ) -> DataFrame:
        """Write the table and a human-readable CSV copy, and return the full-precision table."""
        stored_df = self.write(name, df)
        self.write_csv(name, stored_df, decimals)
        return stored_df

    def write_csv(self, name: str, df: DataFrame, decimals: int | None = None) -> None:
        """Overwrite ``reports/<name>`` as CSV with a header, optionally rounding doubles half to even."""
        if decimals is not None:
            double_columns = [
                column for column, dtype in df.dtypes if dtype == "double"
            ]
            df = df.withColumns(
                {column: bround(column, decimals) for column in double_columns}
            )
        csv_tables.write_csv(df, self.path("reports", name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table written by an upstream job, validating its columns against ``schema`` if given."""
        if not self.has(name):
            raise MissingOutputError(
                f"No finished table '{name}' in {self.folder}; run the job that writes it first"
            )
        actual_schema = self.spark.read.parquet(self.path(name)).schema
        if schema is not None:
            require_columns(name, actual_schema.names, schema.names)
        return scratch.read_stored(self.spark, self.path(name), schema or actual_schema)

    def read_or_write(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building and writing it first if needed."""
        return self.read(name) if self.has(name) else self.write(name, build())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``output_name`` and ``row_count``."""
    counts = [
        df.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
