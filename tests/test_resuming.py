"""Streaming and merge jobs give the same result regardless of input batching or where they are interrupted."""

from collections import defaultdict

import pytest

from tests.exports_by_hand import read_exports
from tests.odd_shop import odd_tables
from tests.support import (
    assert_same_rows,
    create_input_df,
    make_invoice_line,
    collect_sorted_rows,
    run_reference_sql,
    write_table,
)
from tillwise.catalog import get_retail_jobs
from tillwise.operators import cleaning
from tillwise.plans.incremental.tables import (
    CustomerTable,
    MonthlyTable,
    NeighbourTable,
)
from tillwise.sources import batched
from tillwise.sources.store import MissingOutputError, Store
from tillwise.sources.tables import literal_table

INCREMENTAL_INPUT_TABLES = (
    "invoice_feed",
    "rec_requests",
    "served_lists",
    "export_files",
)

# Maps each job to the table whose write is followed by an injected failure.
INTERRUPTION_POINTS = {
    "stream_clean_feed": "clean_feed",
    "stream_daily_country_revenue": "daily_country_revenue",
    "stream_weekly_top_products": "weekly_top_products",
    "stream_basket_assembly": "feed_baskets",
    "stream_stage_promotions": "first_invoices",
    "stream_product_requests": "product_answers",
    "stream_served_list_hits": "seen_purchases",
    "merge_feed_into_customers": "customer_facts",
    "late_lines_monthly_restatement": "monthly_messages",
}


@pytest.fixture
def run_in_two_parts(spark, tmp_path, monkeypatch):
    """Run a job on half of the input, inject a failure while it processes the other half, then restart it."""
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    original_write = Store.write

    def write_input_half(offset):
        for table_name in INCREMENTAL_INPUT_TABLES:
            write_table(data_dir, table_name, odd_tables()[table_name][offset::2])

    def run(job_name, stop_after):
        def write_then_fail(store, table, *args):
            result = original_write(store, table, *args)
            if table.startswith(f"{stop_after}/"):
                raise RuntimeError("stopped by the test")
            return result

        job = get_retail_jobs()[job_name]
        write_table(data_dir, "invoice_lines", odd_tables()["invoice_lines"])
        write_input_half(1)
        job(spark, data_dir, output_dir)
        write_input_half(0)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Store, "write", write_then_fail)
            job(spark, data_dir, output_dir)
        return job(spark, data_dir, output_dir)

    return run


def create_feed_df(spark, *lines):
    return create_input_df(
        spark,
        "invoice_feed",
        [{"message_id": message_id, **row} for message_id, row in enumerate(lines)],
    )


def initialise_table(table, spark, *lines):
    table.start(
        lambda: cleaning.valid_lines(create_input_df(spark, "invoice_lines", lines))
    )
    return table


def test_resumed_neighbour_lists_match_full_rebuild(run_in_two_parts, odd_shop):
    actual_df = run_in_two_parts("incremental_similar_items", "matrix_cells").drop(
        "previous_rank"
    )
    assert_same_rows(
        actual_df.toArrow(),
        run_reference_sql("incremental_similar_items", odd_shop).drop_columns(
            "previous_rank"
        ),
    )


def test_stream_starts_on_empty_source_and_quarantines_invalid_rows(spark, tmp_path):
    data_dir, store = tmp_path / "data", Store(spark)
    write_table(data_dir, "invoice_lines", [make_invoice_line()])
    (data_dir / "invoice_feed.parquet").mkdir()
    assert get_retail_jobs()["stream_clean_feed"](
        spark, str(data_dir), store.folder
    ).isEmpty()

    write_table(
        data_dir,
        "invoice_feed",
        [
            make_invoice_line(message_id=1),
            make_invoice_line(message_id=2, unit_price=float("nan")),
        ]
        * 15_000,
    )
    assert (
        get_retail_jobs()["stream_clean_feed"](
            spark, str(data_dir), store.folder
        ).count()
        == 1
    )
    rejected_table = batched.AppendTable(
        store, "rejected_messages", "message_id bigint, rule_name string"
    )
    assert collect_sorted_rows(rejected_table.read()) == [(2, "price")]


def current_exports(data_dir):
    valid_exports_by_name = defaultdict(list)
    for export in read_exports(data_dir):
        if export.verdict["status"] == "ok":
            valid_exports_by_name[export.file["file_name"]].append(export)
    for file_name, exports in sorted(valid_exports_by_name.items()):
        file, _, lines = max(
            exports,
            key=lambda export: (export.file["delivered_at"], export.file["file_id"]),
        )
        yield file_name, file["file_id"], len(exports), len(lines), sum(
            row["quantity"] or 0 for row in lines
        )


def test_keeps_latest_valid_export_per_file_name(spark, shop):
    assert collect_sorted_rows(
        get_retail_jobs()["stream_export_redeliveries"](spark, shop)
    ) == list(current_exports(shop))


def test_handles_out_of_order_exports(run_in_two_parts, odd_shop):
    assert collect_sorted_rows(
        run_in_two_parts("stream_export_redeliveries", "current_exports")
    ) == list(current_exports(odd_shop))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    march = make_invoice_line()["invoice_date"].replace(month=3)
    table = initialise_table(
        MonthlyTable(Store(spark, tmp_path)),
        spark,
        make_invoice_line(),
        make_invoice_line(invoice_date=march),
    )

    def list_data_files():
        return set((tmp_path / table.LINES).rglob("*.parquet"))

    table.merge(create_feed_df(spark, make_invoice_line()))
    files_before = list_data_files()
    feed_df = create_feed_df(
        spark, make_invoice_line(), make_invoice_line(invoice_date=march, quantity=5)
    )
    table.merge(feed_df)
    files_after = list_data_files()
    table.merge(feed_df)
    assert files_before < files_after == list_data_files()
    assert {file.parent.parent.name for file in files_after - files_before} == {
        "month_end=2024-03-31"
    }
    assert [row[1:] for row in collect_sorted_rows(table.read())] == [
        (2, 2, 4, True),
        (0, 0, 0, False),
        (2, 10, 12, True),
    ]


def test_neighbour_list_updates_when_only_a_neighbour_has_new_purchases(spark):
    table = initialise_table(
        NeighbourTable(Store(spark)),
        spark,
        *[make_invoice_line(stock_code=code) for code in "ABC"],
    )
    table.merge(create_feed_df(spark, make_invoice_line(customer_id=2, stock_code="B")))
    expected = [("A", 1, "C", 1.0, 2), ("A", 2, "B", pytest.approx(0.5**0.5), 1)]
    assert collect_sorted_rows(table.read().filter("stock_code = 'A'")) == expected


def test_merge_requires_initialised_table(spark):
    with pytest.raises(MissingOutputError, match="not been started"):
        CustomerTable(Store(spark)).merge(create_feed_df(spark, make_invoice_line()))


def test_keyed_table_reads_latest_batch_per_key_across_snapshots(spark, monkeypatch):
    monkeypatch.setattr(batched, "COMPACT_EVERY", 2)
    schema = "key string, value int"
    table = batched.KeyedTable(Store(spark), "table", schema, ["key"])

    def create_df(*rows):
        return literal_table(spark, rows, schema)

    table.upsert(create_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)), 0)
    table.upsert(create_df(("a", 5)), 1)
    table.upsert(create_df(("d", 6)), 2, cleared=create_df(("b", None)))
    table.upsert(create_df(("c", 0), ("e", 0)), 3)
    table.upsert(create_df(("c", 7)), 3)
    assert collect_sorted_rows(table.read(before=2)) == [("a", 5), ("b", 3), ("c", 4)]
    assert collect_sorted_rows(table.read()) == [("a", 5), ("c", 7), ("d", 6)]
    assert table.next_batch() == 4


def test_append_table_reads_compacted_files_instead_of_superseded_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(batched, "COMPACT_EVERY", 2)
    table = batched.AppendTable(Store(spark), "table", "id bigint")
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert [collect_sorted_rows(table.read(before)) for before in (2, 4, None)] == [
        list(zip(range(n))) for n in (2, 4, 5)
    ]
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {"batch-000000000", "pack-000000002", "pack-000000004"}
    assert [path.split("/")[-1] for path in table.superseded()] == [
        f"batch-00000000{n}" for n in (1, 2, 4)
    ]
