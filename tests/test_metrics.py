"""Tests that compare ranking metrics, classification metrics and purchase attribution with hand-computed values."""

from datetime import datetime, timedelta

import pytest

from tests.support import create_input_df, make_invoice_line, collect_sorted_rows
from tillwise.operators import attribution, list_evaluation, model_evaluation
from tillwise.sources.tables import literal_table


def test_ranking_metrics(spark):
    purchase_rows = [(1, "A", 1), (1, "C", 1), (1, "F", 1), (2, "A", 1)]
    purchases = literal_table(
        spark, purchase_rows, "customer_id bigint, stock_code string, quantity bigint"
    )
    served_rows = [
        (1, 1, 5, [*"ABCDEF"]),
        (2, 2, 5, ["A"]),
        (3, 2, 3, [None, "A", "A"]),
        (4, 1, 5, None),
        (5, None, 5, ["A"]),
    ]
    served = literal_table(
        spark,
        served_rows,
        "list_id int, customer_id bigint, k int, products array<string>",
    )
    metrics = [
        row[3:]
        for row in collect_sorted_rows(
            list_evaluation.score_lists(served, purchases, assortment=50)
        )
    ]
    assert metrics == [
        pytest.approx((3, 2, 0.4, 2 / 3, 4.0, 0.703918, 5 / 9), abs=1e-6),
        pytest.approx((1, 1, 0.2, 1.0, 2.0, 1.0, 1.0)),
        pytest.approx((1, 2, 2 / 3, 2.0, 100 / 9, 1.130930, 7 / 6), abs=1e-6),
        (3, 0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0, 0),
    ]


def test_classification_metrics(spark):
    rows = (
        [("some", 1, 1)] * 3
        + [("some", 1, 0)] * 2
        + [("some", 0, 1), ("never", 1, 0), ("never", 0, 0)]
    )
    predictions = literal_table(
        spark, rows, "model string, repeat_buyer int, predicted int"
    )
    assert collect_sorted_rows(
        model_evaluation.compute_metrics(predictions, by=["model"])
    ) == [
        ("never", 2, 1, 0, 1, 0, 0.5, 0.0, 0.0, 0.0),
        ("some", 6, 0, 1, 2, 3, 0.5, 0.75, 0.6, 2 / 3),
    ]


def test_30_day_attribution_window_excludes_start_and_includes_end(spark):
    served_at = datetime(2025, 3, 10, 12)
    epsilon = timedelta(microseconds=1)
    window = timedelta(days=30)
    delays = {1: timedelta(0), 2: epsilon, 3: window, 4: window + epsilon}
    lists = [
        {
            "list_id": n,
            "customer_id": n,
            "served_at": served_at,
            "stock_codes": ["A", "A", None],
        }
        for n in delays
    ]
    purchases = [
        make_invoice_line(customer_id=n, invoice_date=served_at + delay)
        for n, delay in delays.items()
    ] * 2
    outcomes = attribution.compute_list_outcomes(
        create_input_df(spark, "served_lists", lists),
        create_input_df(spark, "invoice_lines", purchases),
    )
    expected = [
        (1, 0, None),
        (2, 1, served_at + epsilon),
        (3, 1, served_at + window),
        (4, 0, None),
    ]
    assert collect_sorted_rows(outcomes.drop("recommender")) == expected
