"""Tests that compare the CSV export jobs with a file-by-file reference parser."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.exports_by_hand import read_exports
from tests.odd_shop import HEADER, RECORD
from tests.support import assert_same_rows, collect_sorted_rows, write_table
from tillwise.plans.exports import jobs
from tillwise.sources import csv_exports
from tillwise.sources.store import Store


@pytest.fixture(params=["odd_shop", "large_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ingested_lines_match_reference(spark, data_dir):
    expected = [line for export in read_exports(data_dir) for line in export.lines]
    assert_same_rows(
        jobs.ingest_csv_exports(spark, data_dir).toArrow(),
        pa.Table.from_pylist(expected),
    )


def test_validation_matches_reference(spark, data_dir):
    expected = [export.verdict for export in read_exports(data_dir)]
    assert_same_rows(
        jobs.csv_export_validation(spark, data_dir).toArrow(),
        pa.Table.from_pylist(expected),
    )


def test_malformed_input_is_quarantined_with_reason(spark, odd_shop, tmp_path):
    jobs.ingest_csv_exports(spark, odd_shop, str(tmp_path))
    reasons = Counter(
        row.reason for row in Store(spark, tmp_path).read("export_rejects").collect()
    )
    assert reasons == {
        "empty": 3,
        "missing_columns": 2,
        "field_count": 3,
        "unclosed_quote": 2,
    }


def test_exports_can_be_read_from_a_folder(spark, tmp_path):
    (tmp_path / "branch").mkdir()
    (tmp_path / "branch" / "sales.csv").write_text(f"{HEADER}\n{RECORD}\n")
    (tmp_path / "notes.txt").write_text("not an export")
    parsed = csv_exports.parse(csv_exports.read_export_folder(spark, tmp_path))
    assert collect_sorted_rows(
        csv_exports.get_valid_records(parsed).select("customer_id", "quantity")
    ) == [(17, 2)]
