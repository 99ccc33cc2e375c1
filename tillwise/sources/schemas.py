"""Schemas for the input tables and the persisted tables that downstream jobs read."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
STRING_ARRAY = ArrayType(TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINE_COLUMNS = {
    "invoice_no": TEXT,
    "stock_code": TEXT,
    "description": TEXT,
    "quantity": INT,
    "invoice_date": TIMESTAMP,
    "unit_price": DOUBLE,
    "customer_id": LONG,
    "country": TEXT,
}

# Maps each invoice line column to its header in CSV exports.
EXPORT_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}

# Optional invoice line columns and the defaults used when a source omits them.
OPTIONAL_LINE_COLUMNS = {"description": None, "country": "Unknown"}

INVOICE_LINES = _build_schema(**_LINE_COLUMNS)

INPUT_TABLES = {
    "invoice_lines": INVOICE_LINES,
    "invoice_feed": _build_schema(message_id=LONG, sent_at=TIMESTAMP, **_LINE_COLUMNS),
    "export_files": _build_schema(
        file_id=LONG, file_name=TEXT, delivered_at=TIMESTAMP, content=BinaryType()
    ),
    "rec_requests": _build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        customer_id=LONG,
        country=TEXT,
        stock_code=TEXT,
        cart=STRING_ARRAY,
        top_n=INT,
    ),
    "served_lists": _build_schema(
        list_id=LONG,
        recommender=TEXT,
        customer_id=LONG,
        served_at=TIMESTAMP,
        stock_codes=STRING_ARRAY,
    ),
    "repeat_guesses": _build_schema(
        guess_id=LONG, model=TEXT, customer_id=LONG, scored_at=TIMESTAMP, predicted=INT
    ),
    "product_catalog": _build_schema(
        stock_code=TEXT, product_name=TEXT, department=TEXT
    ),
    "campaign_targets": _build_schema(customer_id=LONG, campaign=TEXT),
}

CLEAN_TRANSACTIONS = _build_schema(**_LINE_COLUMNS, total_price=DOUBLE)

CUSTOMER_FEATURES = _build_schema(
    customer_id=LONG,
    invoices=LONG,
    items=LONG,
    unique_products=LONG,
    total_spend=DOUBLE,
    avg_line_value=DOUBLE,
    recency_days=LONG,
    tenure_days=LONG,
    purchase_rate=DOUBLE,
    country=TEXT,
    repeat_buyer=INT,
)


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(table_name: str, actual: list[str], required: list[str]) -> None:
    """Raise a ``SchemaError`` listing any required columns missing from ``actual``."""
    missing = [name for name in required if name not in actual]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}; it has {', '.join(actual)}"
        )
