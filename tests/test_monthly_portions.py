"""Tests for how monthly invoice lines are partitioned across write tasks."""

from datetime import date, datetime

import pyarrow.parquet as pq

from tests.support import create_input_df, make_invoice_line, collect_sorted_rows
from tillwise.operators import cleaning
from tillwise.plans.incremental import tables
from tillwise.sources.store import Store


def test_large_month_is_split_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_WRITER", 200, raising=False)
    lines = [
        make_invoice_line(
            invoice_no=str(n), invoice_date=datetime(2024, 1 + (n < 50), 5)
        )
        for n in range(1000)
    ]
    table = tables.MonthlyTable(Store(spark, str(tmp_path)))
    table.start(
        lambda: cleaning.valid_lines(
            create_input_df(spark, "invoice_lines", lines)
        ).coalesce(1)
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / table.LINES).rglob("*.parquet")
    ]
    assert sum(row_counts) == 1000 and max(row_counts) < 300
    revenues = collect_sorted_rows(table.read().select("month_end", "revenue"))
    assert revenues == [(date(2024, 1, 31), 1900.0), (date(2024, 2, 29), 100.0)]
