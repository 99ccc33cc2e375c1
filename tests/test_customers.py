"""Tests for customer features, lifecycle stages and reports against hand-calculated results."""

from datetime import date, datetime

from tests.support import create_input_df, make_invoice_line, collect_sorted_rows
from tillwise.operators import cleaning, customers, reports
from tillwise.sources.tables import literal_table


def create_purchases_df(spark, *rows):
    return cleaning.valid_lines(create_input_df(spark, "invoice_lines", rows))


def test_customer_features(spark):
    lines_df = create_purchases_df(
        spark,
        make_invoice_line(invoice_date=datetime(2024, 1, 1, 23), quantity=3),
        make_invoice_line(
            invoice_date=datetime(2024, 1, 2, 1),
            invoice_no="2",
            stock_code="A ",
            country="Belgium",
        ),
        make_invoice_line(
            customer_id=2,
            invoice_no=None,
            stock_code=None,
            country=None,
            invoice_date=datetime(2024, 1, 5),
        ),
    )
    assert collect_sorted_rows(customers.customer_features(lines_df)) == [
        (1, 2, 4, 2, 8.0, 4.0, 2, 0, 2.0, "Belgium", 1),
        (2, 0, 1, 0, 2.0, 2.0, 0, 0, 0.0, None, 0),
    ]


def test_tenure_days_ignores_dst_transitions(spark):
    lines_df = create_purchases_df(
        spark,
        make_invoice_line(invoice_date=datetime(2024, 3, 31, 1)),
        make_invoice_line(invoice_date=datetime(2024, 4, 1, 1)),
    )
    assert customers.customer_activity(lines_df).first()["tenure_days"] == 1


def test_stage_boundaries(spark):
    counts_df = literal_table(spark, [[count] for count in range(5)], "invoices bigint")
    assert collect_sorted_rows(customers.with_stage(counts_df)) == [
        (0, None, None),
        (1, "new", 1),
        (2, "early", 2),
        (3, "early", 2),
        (4, "established", 3),
    ]


def test_first_product_is_selected_by_date_then_invoice_then_code(spark):
    lines_df = create_purchases_df(
        spark,
        make_invoice_line(
            invoice_no="0", stock_code=None, invoice_date=datetime(2023, 1, 1)
        ),
        make_invoice_line(invoice_no=None, stock_code="A"),
        make_invoice_line(invoice_no="9", stock_code="B"),
        make_invoice_line(invoice_no="10", stock_code="D"),
        make_invoice_line(invoice_no="10", stock_code="C"),
    )
    assert customers.first_products(lines_df).first()["stock_code"] == "C"


def test_first_invoice_features_exclude_later_invoices(spark):
    lines_df = create_purchases_df(
        spark,
        make_invoice_line(invoice_no=None, invoice_date=datetime(2023, 1, 1)),
        make_invoice_line(quantity=2),
        make_invoice_line(quantity=3, invoice_date=datetime(2024, 1, 3, 12)),
        make_invoice_line(
            invoice_no="2", quantity=50, invoice_date=datetime(2024, 1, 11, 12)
        ),
        make_invoice_line(customer_id=2, invoice_no=None),
    )
    assert collect_sorted_rows(customers.first_invoice_features(lines_df)) == [
        (1, 10, 2, 5, 10.0)
    ]


def test_monthly_revenue_includes_months_without_sales(spark):
    lines_df = create_purchases_df(
        spark,
        make_invoice_line(),
        make_invoice_line(invoice_date=datetime(2024, 3, 31, 23, 59), quantity=2),
    )
    expected = [
        (date(2024, 1, 31), 2.0),
        (date(2024, 2, 29), 0.0),
        (date(2024, 3, 31), 4.0),
    ]
    assert collect_sorted_rows(reports.monthly_revenue(lines_df)) == expected


def test_stage_distribution_includes_stages_without_customers(spark):
    counts_df = customers.invoice_counts(
        create_purchases_df(
            spark,
            make_invoice_line(),
            make_invoice_line(customer_id=2, invoice_no=None),
        )
    )
    assert collect_sorted_rows(reports.stage_distribution(counts_df)) == [
        ("early", 0, 0.0),
        ("established", 0, 0.0),
        ("new", 1, 50.0),
    ]
