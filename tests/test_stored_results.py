"""Tests for the refresh, review, lookup and export jobs that read a previous run's outputs."""

import csv
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support import get_formatted_plan, collect_sorted_rows, write_table
from tillwise import cli
from tillwise.catalog import get_retail_jobs
from tillwise.sources import csv_tables
from tillwise.sources.store import MissingOutputError
from tillwise.sources.tables import literal_table


def read_csv_records(directory):
    records = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_csv_round_trips_losslessly_and_is_readable_by_standard_parser(spark, tmp_path):
    texts = [
        None,
        "",
        " 007\t",
        'a,"b"',
        '""',
        "one\ntwo",
        "one\r\ntwo\r",
        "\\",
        "#é😀",
        "null",
        "x" * 9000,
    ]
    rows = [
        (text, index, 0.1 + 0.2, datetime(2024, 3, 31, 1, 30, 0, 123456))
        for index, text in enumerate(texts)
    ]
    df = literal_table(
        spark,
        [*rows, (None,) * 4],
        "text string, place int, share double, at timestamp_ntz",
    )
    csv_tables.write_csv(df, str(tmp_path / "full"))
    assert collect_sorted_rows(
        csv_tables.read_csv(spark, str(tmp_path / "full"), df.schema)
    ) == collect_sorted_rows(df)
    assert [record["text"] for record in read_csv_records(tmp_path / "full")] == [
        text or "" for text in [*texts, None]
    ]
    csv_tables.write_csv(df.filter(lit(False)), str(tmp_path / "empty"))
    assert [
        part_file.read_text() for part_file in (tmp_path / "empty").glob("*.csv")
    ] == ["text,place,share,at\n"]


def test_customer_lookup_pushes_filter_down_to_scan(
    spark, odd_shop, tmp_path, written_plans, capsys
):
    all_customers_df = get_retail_jobs()["customer_lookup"](
        spark, odd_shop, str(tmp_path)
    )
    known_id = all_customers_df.filter("found").first().customer_id
    lookup_df = get_retail_jobs()["lookup_from_stored_tables"](
        spark, str(tmp_path), [known_id, known_id, 10**9]
    )
    assert collect_sorted_rows(lookup_df.filter("found")) == collect_sorted_rows(
        all_customers_df.filter(col("customer_id") == known_id)
    )
    assert collect_sorted_rows(
        lookup_df.filter("NOT found").select("customer_id", "item_rank", "stage")
    ) == [(10**9, 0, None)]
    assert "In(customer_id" in list(written_plans.values())[-1] + get_formatted_plan(
        lookup_df
    )
    assert (
        cli.main(
            [
                "lookup_from_stored_tables",
                "--output-dir",
                str(tmp_path),
                "--customer-ids",
                "987654",
            ]
        )
        == 0
    )
    assert "987654" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "more"),
    [
        ("refresh", ["nowhere"]),
        ("review", ["nowhere"]),
        ("export", []),
        ("lookup", [[1]]),
    ],
)
def test_stored_table_jobs_raise_on_missing_upstream_output(
    spark, tmp_path, name, more
):
    with pytest.raises(MissingOutputError):
        get_retail_jobs()[f"{name}_from_stored_tables"](spark, str(tmp_path), *more)
