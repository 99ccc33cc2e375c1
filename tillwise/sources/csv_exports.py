"""Parse CSV exports of invoice lines, given as one row per file with the raw bytes in ``content``.

Spark's CSV reader requires the same encoding and header for all files and does not preserve record
numbers. These exports vary in both, so they are decoded and split with column expressions.
Malformed files and records are reported and never fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    expr,
    get,
    greatest,
    is_valid_utf8,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tillwise.functions.text import join_codes, strip
from tillwise.sources.schemas import (
    DOUBLE,
    EXPORT_HEADERS,
    INT,
    INVOICE_LINES,
    LONG,
    TIMESTAMP,
    OPTIONAL_LINE_COLUMNS,
)

OK = "ok"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
REQUIRED_HEADERS = sorted(
    header
    for name, header in EXPORT_HEADERS.items()
    if name not in OPTIONAL_LINE_COLUMNS
)
LINES_PER_CHUNK = 1000

# An opening quote is only recognised at the start of a field. Text between a closing quote and the comma is kept.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'

# Patterns that a raw value must match to be cast to each type.
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_VALUE_PATTERNS = {
    INT: r"\A-?[0-9]+\z",
    LONG: _NUMBER,
    DOUBLE: _NUMBER,
    TIMESTAMP: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.csv`` files under ``path`` into the ``export_files`` schema."""
    df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(str(path))
    )
    return df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").cast(TIMESTAMP).alias("delivered_at"),
        "content",
    )


def parse(files: DataFrame) -> DataFrame:
    """Parse exports into one row per file (``record_no`` 0) and one per record, each with its file's status.

    Records have either the typed invoice line columns, or a ``fault`` and their ``raw_text``. Persist the
    result once, then pass it to ``get_valid_records``, ``rejects`` and ``build_validation_report``.
    """
    fault = when(isnull("fields"), "unclosed_quote").when(
        size("fields") != size("header"), "field_count"
    )
    records = (
        _split_lines(_inspect_files(files))
        .withColumn("fault", when(col("record_no") > 0, fault))
        .withColumn("fields", when(_is_valid_record(), col("fields")))
        .withColumns({name: _field_text(name) for name in INVOICE_LINES.names})
    )
    return records.select(
        "file_id",
        "record_no",
        "encoding",
        "status",
        "missing_columns",
        "fault",
        expr("if(fault IS NULL, NULL, line) AS raw_text"),
        *[_cast_field(field).alias(field.name) for field in INVOICE_LINES],
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records from valid files. Unparseable values are null."""
    return parsed.filter(_is_valid_record()).select(
        "file_id", "record_no", *INVOICE_LINES.names
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return rejected files (null ``record_no``) and malformed records from valid files, each with a reason."""
    is_bad_file = (col("record_no") == 0) & (col("status") != OK)
    return parsed.filter(
        is_bad_file | (col("status") == OK) & col("fault").isNotNull()
    ).select(
        "file_id",
        nullif("record_no", lit(0)).alias("record_no"),
        coalesce("fault", "status").alias("reason"),
        coalesce("raw_text", "missing_columns").alias("detail"),
    )


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its encoding, status, and total, malformed and undated record counts."""
    return parsed.groupBy("file_id", "encoding", "status", "missing_columns").agg(
        F.max("record_no").alias("records"),
        count("fault").alias("ragged_records"),
        count_if(_is_valid_record() & col("invoice_date").isNull()).alias(
            "undated_records"
        ),
    )


def _is_valid_record() -> Column:
    return expr(f"record_no > 0 AND status = '{OK}' AND fault IS NULL")


def _inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's encoding, non-empty lines, header and status. A header with an unclosed quote has no columns."""
    as_utf8 = col("content").cast("string")
    first_line = get("lines", 0)
    encoding = when(is_valid_utf8(as_utf8), "UTF-8").when(
        as_utf8.isNotNull(), "ISO-8859-1"
    )
    text = when(col("encoding") == "UTF-8", as_utf8).otherwise(
        decode("content", "ISO-8859-1")
    )
    # Strip the byte-order mark (BOM), including a UTF-8 BOM in a file decoded as ISO-8859-1.
    without_bom = regexp_replace(text, r"\A(\x{FEFF}|\xEF\xBB\xBF)", "")
    header_names = coalesce(
        transform(_fields(first_line), lambda name: strip(name)), array()
    )
    missing_headers = join_codes(array_except(lit(REQUIRED_HEADERS), "header"))
    status = (
        when(isnull("header"), EMPTY)
        .when(isnull("missing_columns"), OK)
        .otherwise(MISSING_COLUMNS)
    )
    return (
        files.withColumn("encoding", encoding)
        .withColumn(
            "lines",
            array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), ""),
        )
        .withColumn("header", when(first_line.isNotNull(), header_names))
        .withColumn("missing_columns", nullif(missing_headers, lit("")))
        .withColumn("status", status)
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per ``line`` with its ``fields``, keeping one row for an empty file.

    Lines are repartitioned in chunks so that a large file is parsed by multiple tasks.
    """
    offsets = sequence(
        lit(0), greatest(size("lines") - 1, lit(0)), lit(LINES_PER_CHUNK)
    )
    chunks = transform(
        offsets, lambda offset: F.slice("lines", offset + 1, LINES_PER_CHUNK)
    )
    records = transform(
        "chunk", lambda line: struct(line.alias("line"), _fields(line).alias("fields"))
    )
    file_cols = ["file_id", "encoding", "status", "missing_columns", "header"]
    return (
        files.select(*file_cols, posexplode_outer(chunks).alias("chunk_no", "chunk"))
        .repartition("file_id", "chunk_no")
        .select(
            *file_cols, "chunk_no", posexplode_outer(records).alias("place", "record")
        )
        .selectExpr(
            *file_cols,
            "record.*",
            f"bigint(chunk_no) * {LINES_PER_CHUNK} + coalesce(place, 0) AS record_no",
        )
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed quote."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(
        line.rlike(_CLOSED_LINE), transform(raw_fields, _unquote_field)
    )


def _unquote_field(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_extract(field, _QUOTED_FIELD, 2))
    ).otherwise(field)


def _field_text(name: str) -> Column:
    """Return the field under the first matching header, or the default value if the file lacks the column."""
    index = array_position("header", EXPORT_HEADERS[name]).cast(INT) - 1
    return coalesce(get("fields", index), lit(OPTIONAL_LINE_COLUMNS.get(name)))


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    if field.dataType not in _VALUE_PATTERNS:
        return nullif(text, lit(""))
    cast_input = substring_index(text, ".", 1) if field.dataType == LONG else text
    value = when(
        text.rlike(_VALUE_PATTERNS[field.dataType]), cast_input.try_cast(field.dataType)
    )
    # A value that overflows a double is cast to infinity rather than null, so null it explicitly.
    return (
        when(F.abs(value) < float("inf"), value) if field.dataType == DOUBLE else value
    )
