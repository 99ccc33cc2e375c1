"""Tests for the cleaning rules and for reading invoice lines that do not match the declared schema."""

from datetime import datetime

import pytest

from tests.support import create_input_df, make_invoice_line, collect_sorted_rows
from tillwise.functions.text import WHITE_SPACE, strip
from tillwise.operators import cleaning
from tillwise.sources.schemas import INVOICE_LINES, SchemaError
from tillwise.sources.tables import conform_lines, literal_table, read_invoice_lines

INVALID_LINE_CASES = [
    (make_invoice_line(customer_id=None, quantity=0), "customer"),
    (make_invoice_line(invoice_date=None), "date"),
    (make_invoice_line(invoice_no="C1", unit_price=None), "cancellation"),
    (make_invoice_line(quantity=0), "quantity"),
    (make_invoice_line(quantity=None), "quantity"),
    (make_invoice_line(unit_price=float("nan")), "price"),
    (make_invoice_line(unit_price=-0.0), "price"),
    (make_invoice_line(invoice_no=None), None),
    (make_invoice_line(invoice_no="c1"), None),
    (make_invoice_line(invoice_no=" C1", quantity=9), None),
]


def test_reports_first_failed_rule_per_line(spark):
    raw_df = create_input_df(
        spark, "invoice_lines", [row for row, _ in INVALID_LINE_CASES]
    )
    assert [
        rule for (rule,) in raw_df.select(cleaning.first_failed_rule()).collect()
    ] == [rule for _, rule in INVALID_LINE_CASES]


def test_cleaning_funnel_accounts_for_every_line(spark):
    assert collect_sorted_rows(
        cleaning.cleaning_funnel(
            create_input_df(
                spark, "invoice_lines", [row for row, _ in INVALID_LINE_CASES]
            )
        )
    ) == [
        (0, "raw", 0, 10),
        (1, "customer", 1, 9),
        (2, "date", 1, 8),
        (3, "cancellation", 1, 7),
        (4, "quantity", 2, 5),
        (5, "price", 2, 3),
        (6, "outlier", 1, 2),
    ]


def test_outlier_threshold_is_interpolated(spark):
    raw_df = create_input_df(
        spark,
        "invoice_lines",
        [
            make_invoice_line(quantity=quantity, unit_price=1.0)
            for quantity in range(1, 11)
        ],
    )
    assert cleaning.compute_outlier_threshold(
        cleaning.valid_lines(raw_df)
    ) == pytest.approx(9.991)
    assert cleaning.clean_lines(raw_df).count() == 9


def test_drops_all_lines_when_totals_are_equal(spark):
    assert cleaning.clean_lines(
        create_input_df(spark, "invoice_lines", [make_invoice_line()] * 3)
    ).isEmpty()


def test_infinite_price_is_dropped_as_outlier(spark):
    raw_df = create_input_df(
        spark,
        "invoice_lines",
        [
            make_invoice_line(),
            make_invoice_line(unit_price=3.0),
            make_invoice_line(unit_price=float("inf")),
        ],
    )
    assert collect_sorted_rows(cleaning.clean_lines(raw_df).select("total_price")) == [
        (2.0,),
        (3.0,),
    ]


def test_strip_trims_all_whitespace_characters(spark):
    texts = [
        "",
        "a b",
        "~",
        "~ ",
        "é",
        *[text for space in WHITE_SPACE for text in (space, f"{space}a", f"é{space}")],
    ]
    actual = (
        literal_table(spark, [[text] for text in [*texts, None]], "text string")
        .select(strip("text"))
        .collect()
    )
    assert [text for (text,) in actual] == [*[text.strip() for text in texts], None]


def test_schema_error_lists_missing_columns(spark):
    raw_df = create_input_df(spark, "invoice_lines", [make_invoice_line()]).drop(
        "quantity", "unit_price"
    )
    with pytest.raises(SchemaError, match="quantity, unit_price"):
        conform_lines(raw_df)


def test_country_and_description_are_optional(spark):
    raw_df = create_input_df(spark, "invoice_lines", [make_invoice_line()]).drop(
        "country", "description"
    )
    assert conform_lines(raw_df).first().asDict() == make_invoice_line(
        country="Unknown", description=None
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "iso-8859-1"])
def test_reads_invoice_lines_from_csv(spark, tmp_path, encoding):
    # Synthetic data; the second record is intentionally malformed.
    csv_text = (
        "InvoiceNo, StockCode ,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '1,007,"Crème, 7"" jar",3,12/1/2024 8:26,2.5,17.0,France\n'
        "2,007,Mug,many,2024-02-30 00:00:00,free,,France\n"
    )
    (tmp_path / "ledger.csv").write_text(csv_text, encoding=encoding)
    lines_df = read_invoice_lines(spark, str(tmp_path / "ledger.csv"))
    assert lines_df.schema == INVOICE_LINES
    assert collect_sorted_rows(lines_df) == [
        (
            "1",
            "007",
            'Crème, 7" jar',
            3,
            datetime(2024, 12, 1, 8, 26),
            2.5,
            17,
            "France",
        ),
        ("2", "007", "Mug", None, None, None, None, "France"),
    ]
