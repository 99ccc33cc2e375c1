"""Tests for the contents of customer fact rows, using synthetic invoice lines."""

from datetime import datetime

from tests.support import create_input_df, make_invoice_line, collect_sorted_rows
from tillwise.operators import cleaning, customers


def test_only_country_rows_have_subtotals(spark):
    first_date = datetime(2024, 1, 1)
    last_date = datetime(2024, 2, 1)
    lines = [
        make_invoice_line(invoice_date=first_date),
        make_invoice_line(invoice_date=first_date, stock_code="B", quantity=2),
        make_invoice_line(
            invoice_date=last_date, invoice_no=None, stock_code=None, country=None
        ),
    ]
    facts_df = customers.customer_facts(
        cleaning.valid_lines(create_input_df(spark, "invoice_lines", lines))
    )
    non_country_df = facts_df.filter("NOT by_country").select(
        "items", "total_spend", "first_purchase", "last_purchase"
    )
    assert set(collect_sorted_rows(non_country_df)) == {(None,) * 4}
    assert collect_sorted_rows(customers.customer_totals(facts_df)) == [
        (1, 1, 2, 3, 4, 8.0, first_date, last_date, "France")
    ]
