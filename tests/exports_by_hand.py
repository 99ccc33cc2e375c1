"""Reference parser for CSV exports, built on Python's ``csv`` module and used to verify the Spark jobs."""

import codecs
import csv
import math
import re
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

REQUIRED_COLUMNS = [
    "CustomerID",
    "InvoiceDate",
    "InvoiceNo",
    "Quantity",
    "StockCode",
    "UnitPrice",
]


class Export(NamedTuple):
    file: dict
    verdict: dict
    lines: list[dict]


def read_exports(data_dir):
    return [
        _parse_export(file)
        for file in pq.read_table(Path(data_dir, "export_files.parquet")).to_pylist()
    ]


def _parse_export(file):
    encoding, text = _decode_content(file["content"])
    rows = [_fields(row) for row in re.split(r"\r?\n", text) if row]
    header = [name.strip() for row in rows[:1] for name in row]
    records = rows[1:]
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in header]
    status = "empty" if not rows else "missing_columns" if missing_columns else "ok"
    well_formed_records = {
        record_no: fields
        for record_no, fields in enumerate(records, 1)
        if len(fields) == len(header)
    }
    lines = [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            **_cast_record(dict(zip(header[::-1], fields[::-1], strict=True))),
        }
        for record_no, fields in well_formed_records.items()
        if status == "ok"
    ]
    validation_result = {
        "file_id": file["file_id"],
        "encoding": encoding,
        "status": status,
        "missing_columns": (
            "|".join(missing_columns) if status == "missing_columns" else None
        ),
        "records": len(records),
        "ragged_records": len(records) - len(well_formed_records),
        "undated_records": sum(line["invoice_date"] is None for line in lines),
    }
    return Export(file, validation_result, lines)


def _decode_content(content):
    if content is None:
        return None, ""
    try:
        return "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "ISO-8859-1", content.removeprefix(codecs.BOM_UTF8).decode("iso-8859-1")


def _fields(row):
    try:
        return next(csv.reader([row], strict=True))
    except csv.Error:
        return []


def _cast_record(record):
    price = float(record["UnitPrice"]) if _is_number(record["UnitPrice"]) else math.inf
    return {
        "invoice_no": record["InvoiceNo"] or None,
        "stock_code": record["StockCode"] or None,
        "description": record.get("Description") or None,
        "quantity": (
            None
            if "." in record["Quantity"]
            else _parse_integer_part(record["Quantity"], bits=32)
        ),
        "invoice_date": _parse_timestamp(record["InvoiceDate"]),
        "unit_price": price if math.isfinite(price) else None,
        "customer_id": _parse_integer_part(record["CustomerID"], bits=64),
        "country": record.get("Country", "Unknown") or None,
    }


def _is_number(text):
    return re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)


def _parse_integer_part(text, bits):
    number = int(text.partition(".")[0]) if _is_number(text) else math.inf
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def _parse_timestamp(text):
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None
