"""Tests for the aggregation of customer totals, using synthetic invoice lines."""

import re

from tests.support import (
    create_input_df,
    make_invoice_line,
    get_formatted_plan,
    collect_sorted_rows,
)
from tillwise.operators import cleaning, customers
from tillwise.sources.scratch import materialize


def test_country_selection_does_not_sort_invoices_or_products(spark):
    lines = [
        make_invoice_line(country=country, stock_code=code)
        for country in ("Spain", "France", None)
        for code in "AB"
    ]
    facts_df = materialize(
        customers.customer_facts(
            cleaning.valid_lines(create_input_df(spark, "invoice_lines", lines))
        )
    )
    totals_df = customers.customer_totals(facts_df)
    sort_inputs = re.findall(r"\) Sort\nInput (.*)", get_formatted_plan(totals_df))
    assert sort_inputs and not re.search("invoice_no|stock_code", "".join(sort_inputs))
    assert collect_sorted_rows(
        totals_df.select("invoices", "unique_products", "line_count", "country")
    ) == [(1, 2, 6, "France")]
