"""Tests for jobs against hand-calculated results on a small synthetic dataset.

    customer  country  invoices (month: products)                  predicted
    1         France   Jan: A B    Feb: A B    Mar: A C    Apr: D  1
    2         France   Jan: A B    Mar: B C                        1
    3         Spain    Jan: E      Feb: D                          1
    4         Spain    Feb: 9 D                                    1
    5         Spain    Jan: A B C  Apr: C                          0
    6         none     Jan: F      Feb: F      Mar: F      Apr: F  1
    7         none     Mar: G                                      none

Units sold: D 11, A and B 5, C and F 4, E and G 1. Over customers 1, 2 and 5 the product vectors are
A (3, 1, 1), B (2, 2, 1) and C (1, 1, 2). D has quantity 1 for customers 1 and 3, and 9 for customer 4.
"""

import math
from datetime import datetime

import pytest

from tests.support import make_invoice_line, collect_sorted_rows, write_table
from tillwise.catalog import get_retail_jobs
from tillwise.operators import collaborative, lists
from tillwise.operators.ranking import UNLIMITED
from tillwise.sources.store import Store

PURCHASES = {
    1: ("France", {1: "AB", 2: "AB", 3: "AC", 4: "D"}),
    2: ("France", {1: "AB", 3: "BC"}),
    3: ("Spain", {1: "E", 2: "D"}),
    4: ("Spain", {2: "D" * 9}),
    5: ("Spain", {1: "ABC", 4: "C"}),
    6: (None, dict.fromkeys(range(1, 5), "F")),
    7: (None, {3: "G"}),
}
REQUESTS = [
    {
        "request_id": 1,
        "customer_id": 1,
        "country": "France",
        "stock_code": "A",
        "top_n": UNLIMITED,
    },
    {
        "request_id": 2,
        "customer_id": 2,
        "country": "Spain",
        "stock_code": "C",
        "top_n": 1,
    },
    {
        "request_id": 3,
        "customer_id": 3,
        "country": "Peru",
        "stock_code": "G",
        "top_n": 2,
    },
    {"request_id": 4, "customer_id": 4, "country": "Spain", "top_n": 2},
    {"request_id": 5, "customer_id": 99, "top_n": 3},
    {"request_id": 6, "customer_id": 1, "stock_code": "A", "top_n": 0},
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("paper_shop")
    lines = [
        make_invoice_line(
            customer_id=customer_id,
            country=country,
            invoice_no=f"{customer_id}{month}",
            stock_code=code,
        )
        | {"invoice_date": datetime(2024, month, 1)}
        for customer_id, (country, invoices) in PURCHASES.items()
        for month, codes in invoices.items()
        for code in codes
    ]
    # Add one high-priced line so that the outlier filter removes only that line.
    write_table(
        data_dir, "invoice_lines", [*lines, make_invoice_line(unit_price=1000.0)]
    )
    predictions = [
        {
            "guess_id": n,
            "model": "crm_rules",
            "customer_id": n,
            "predicted": int(n != 5),
        }
        for n in range(1, 7)
    ]
    write_table(data_dir, "repeat_guesses", predictions)
    write_table(data_dir, "rec_requests", REQUESTS)
    write_table(data_dir, "campaign_targets", [{"customer_id": 3}, {"customer_id": 99}])
    write_table(
        data_dir,
        "product_catalog",
        [{"stock_code": code, "department": code} for code in "ABCDWXYZ"],
    )
    recommendations = [
        ("x", 1, "BCD"),
        ("x", 1, "AZ"),
        ("x", 3, "EDA"),
        ("x", 99, "A"),
        ("y", 1, ""),
    ]
    served_lists = [
        {
            "list_id": list_id,
            "recommender": name,
            "customer_id": customer_id,
            "stock_codes": list(codes),
        }
        for list_id, (name, customer_id, codes) in enumerate(recommendations)
    ]
    write_table(data_dir, "served_lists", served_lists)
    feed_purchases = [(1, "C", "91"), (4, "G", "92"), (4, "G", "93"), (4, "G", "94")]
    timestamps = {"invoice_date": datetime(2025, 1, 1), "sent_at": datetime(2025, 1, 1)}
    messages = [
        make_invoice_line(
            customer_id=customer_id,
            stock_code=code,
            invoice_no=invoice_no,
            message_id=int(invoice_no),
        )
        for customer_id, code, invoice_no in feed_purchases
    ]
    write_table(
        data_dir, "invoice_feed", [message | timestamps for message in messages]
    )
    return lambda name, **options: get_retail_jobs()[name](
        spark, str(data_dir), **options
    )


@pytest.fixture
def stocked(monkeypatch):
    """Record the length of every recommendation list built by ``lists.gather``, by source and list key."""
    lengths, original_gather = {}, lists.gather

    def gather_spy(*entries):
        lists_df = original_gather(*entries)
        lengths.update(
            {(row.source, row.list_key): len(row.entries) for row in lists_df.collect()}
        )
        return lists_df

    monkeypatch.setattr(lists, "gather", gather_spy)
    return lengths


def test_hybrid_routing_covers_every_branch(run):
    assert collect_sorted_rows(run("hybrid_routing")) == [
        (1, 1, "established", "collaborative_filtering", "B|C|D"),
        (2, 1, "early", "apriori", "B"),
        (3, 1, "early", "popularity_fallback", "D|A|B|C|F"),
        (4, 1, "new", "popularity_country", "D|C|A|B|E"),
        (5, 0, "early", "popularity_country", "D|C|A|B|E"),
        (6, 1, "established", "popularity_fallback", "D|A|B|C|F"),
        (7, 0, "new", "popularity_country", "D|A|B|C|F"),
    ]


def test_unlimited_request_does_not_extend_other_hybrid_lists(run, stocked):
    assert collect_sorted_rows(run("hybrid_request_serving")) == [
        (1, 1, 1, "established", "collaborative_filtering", "B|C|D"),
        (2, 2, 1, "early", "apriori", "B"),
        (3, 3, 1, "early", "popularity_fallback", "D|A"),
        (4, 4, 1, "new", "popularity_country", "D|C"),
        (5, 99, None, "cold_start", "popularity_country", "D|A|B"),
    ]
    assert stocked == {
        ("similarity", "A"): 3,
        ("rules", "A"): 1,
        ("country", "Spain"): 2,
        ("global", ""): 3,
    }


def test_unlimited_request_does_not_extend_other_country_lists(run, stocked):
    assert collect_sorted_rows(run("country_popularity_requests")) == [
        (1, "country", "A|B|C|D"),
        (2, "country", "D"),
        (3, "global", "D|A"),
        (4, "country", "D|C"),
        (5, "global", "D|A|B"),
    ]
    assert stocked == {
        ("country", "France"): 4,
        ("country", "Spain"): 2,
        ("global", ""): 3,
    }


def test_unlimited_streaming_request_uses_precomputed_similarities(
    spark, run, stocked, monkeypatch
):
    store = Store(spark)
    original_similar_items = collaborative.similar_items

    def guarded_similar_items(*args, **kwargs):
        assert not spark.streams.active
        return original_similar_items(*args, **kwargs)

    monkeypatch.setattr(collaborative, "similar_items", guarded_similar_items)
    responses_df = run("stream_product_requests", output_dir=store.folder)
    assert collect_sorted_rows(responses_df) == [
        (1, "A", "B|C|D", "B"),
        (2, "C", "B", "B"),
        (3, "G", "", ""),
    ]
    assert stocked == {
        ("similarity", "A"): 3,
        ("rules", "A"): 1,
        ("similarity", "C"): 1,
        ("rules", "C"): 1,
    }


def test_rules_rank_by_confidence_then_lift_then_text(run):
    """A and B are in five baskets each and share four. C is in four, two with A and two with B."""
    expected = [
        ("A", 1, "B", 0.8),
        ("B", 1, "A", 0.8),
        ("C", 1, "B", 0.5),
        ("C", 2, "A", 0.5),
    ]
    assert collect_sorted_rows(run("rule_recommendations")) == expected


def test_higher_confidence_threshold_yields_fewer_rules(run):
    """One basket in sixteen meets every support threshold. A is the seed product for customers 1, 2 and 5."""
    by_confidence = [(30, 11, 8, 3, 3), (50, 11, 6, 3, 3), (70, 11, 2, 2, 3)]
    assert collect_sorted_rows(run("rule_threshold_sweep")) == [
        (support, *row) for support in (5, 10, 30) for row in by_confidence
    ]


def test_external_recommenders_are_evaluated_on_latest_lists(run):
    """Customer 1 bought four products, one of them on their latest list. Customer 3 bought two, both on theirs."""
    assert collect_sorted_rows(run("compare_recommenders")) == [
        pytest.approx(("x", 2, 2 / 7, 0.3, 0.625, 0.42, 0.1, 0.375, 0.14)),
        ("y", 0, 0.0, 0.0, 0.0, 0.0, None, None, None),
    ]


def test_recommends_unpurchased_products_from_similar_customers(run):
    assert collect_sorted_rows(run("user_based_recommendations")) == [
        (3, 1, "A", 3),
        (3, 2, "B", 2),
        (3, 3, "C", 1),
    ]


def test_full_history_recommends_neighbour_of_last_product(run):
    assert collect_sorted_rows(run("full_history_recommendations")) == [
        (1, 1, "E", pytest.approx(1 / math.sqrt(83)))
    ]


def test_diversity_counts_slots_and_catalog_products(run):
    metrics = {
        row[0]: row[1:] for row in collect_sorted_rows(run("recommendation_diversity"))
    }
    assert metrics["apriori"] == (1, 1, 1, 1 / 8, 1.0, 1.0)
    assert metrics["all"] == (
        7,
        29,
        6,
        4 / 8,
        pytest.approx(7 / 29),
        pytest.approx(24 / 7),
    )


@pytest.mark.parametrize(
    "name", ["recommender_evaluation", "leak_free_recommender_evaluation"]
)
def test_all_recommenders_are_evaluated_on_holdout_customer(run, name):
    """Customer 5 is held out and bought A, B and C of the seven products. The lists are B C D, B, and D A B F C E G."""
    expected = [
        (
            "Collaborative Filtering (Item-based)",
            5,
            0.4,
            2 / 3,
            0.56,
            0.76536,
            2 / 3,
            1.0,
        ),
        (
            "Collaborative Filtering (Item-based)",
            10,
            0.2,
            2 / 3,
            0.2,
            0.76536,
            2 / 3,
            1.0,
        ),
        ("Market Basket (Apriori)", 5, 0.2, 1 / 3, 0.28, 0.46928, 1 / 3, 1.0),
        ("Market Basket (Apriori)", 10, 0.1, 1 / 3, 0.1, 0.46928, 1 / 3, 1.0),
        ("Popularity-based", 5, 0.6, 1.0, 0.84, 0.71226, 0.58889, 1.0),
        ("Popularity-based", 10, 0.3, 1.0, 0.3, 0.71226, 0.58889, 1.0),
    ]
    assert collect_sorted_rows(run(name)) == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]


def test_hybrid_is_evaluated_on_next_period_purchases(run):
    """Customer 1 later buys C, ranked second on their list. Customer 4 buys G, which is never recommended."""
    expected = [
        ("all", 2, 0.1, 0.5, 0.31546, 0.25, 0.1),
        ("collaborative_filtering", 1, 0.2, 1.0, 0.63093, 0.5, 0.2),
        ("popularity_country", 1, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert collect_sorted_rows(run("next_period_hybrid_evaluation")) == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]


def test_second_and_fourth_invoices_trigger_stage_promotions(run):
    assert collect_sorted_rows(run("stream_stage_promotions").drop("reached_at")) == [
        (4, "early", "92"),
        (4, "established", "94"),
    ]


def test_monthly_revenue_is_grouped_by_stage_at_month_end(run):
    actual = [
        (month_end.month, *values)
        for month_end, *values in collect_sorted_rows(run("monthly_revenue_by_stage"))
    ]
    assert actual == [
        (1, "new", 5, 18.0),
        (2, "early", 3, 8.0),
        (2, "new", 1, 18.0),
        (3, "early", 3, 10.0),
        (3, "new", 1, 2.0),
        (4, "early", 1, 2.0),
        (4, "established", 2, 4.0),
    ]


def test_point_in_time_features_use_only_january_and_label_includes_day_90(run):
    assert collect_sorted_rows(run("point_in_time_training_set")) == [
        ("test", 1, 1, 2, 2, 4.0, 2.0, 1, 0, "France", 1),
        ("test", 2, 1, 2, 2, 4.0, 2.0, 1, 0, "France", 1),
        ("test", 3, 1, 1, 1, 2.0, 2.0, 1, 0, "Spain", 1),
        ("test", 5, 1, 3, 3, 6.0, 2.0, 1, 0, "Spain", 1),
        ("test", 6, 1, 1, 1, 2.0, 2.0, 1, 0, None, 1),
    ]
