"""Tests that compare frequent itemsets and association rules with brute-force subset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import collect_sorted_rows
from tillwise.operators import itemsets, rules
from tillwise.sources.tables import literal_table


def mine_itemsets(spark, baskets, min_support):
    rows = [
        (str(invoice_no), code)
        for invoice_no, basket in enumerate(baskets)
        for code in basket
    ]
    return itemsets.frequent_itemsets(
        literal_table(spark, rows, "invoice_no string, stock_code string"), min_support
    )


@pytest.fixture(scope="module")
def few_rules(spark):
    return rules.association_rules(
        mine_itemsets(spark, ["abc", "abc", "aab", "ac", "bd"], 0.4)
    )


def test_finds_all_frequent_itemsets(spark):
    rng = random.Random(2)
    baskets = [
        rng.choices("aaabbbccdefgh", k=rng.randint(1, 10)) for _ in range(93)
    ] + ["xyz"] * 7
    subsets = [
        items
        for basket in baskets
        for size in range(1, 9)
        for items in combinations(sorted(set(basket)), size)
    ]
    # Boundary case: in floating point, 0.07 * 100 is slightly greater than 7.
    expected = sorted(
        (list(items), count) for items, count in Counter(subsets).items() if count >= 7
    )
    assert (["x", "y", "z"], 7) in expected
    assert collect_sorted_rows(mine_itemsets(spark, baskets, 0.07).table) == expected


def test_trims_stock_codes_and_ignores_empty_baskets(spark):
    actual = mine_itemsets(spark, [["a", " a", None], ["A"], [" ", ""]], 0.5)
    assert (actual.basket_count, collect_sorted_rows(actual.table)) == (
        2,
        [(["A"], 1), (["a"], 1)],
    )


def test_rejects_zero_min_support(spark):
    with pytest.raises(ValueError, match="min_support"):
        mine_itemsets(spark, ["ab"], 0)


def test_rules_can_have_several_consequents(few_rules):
    actual = {
        (rule.antecedents, rule.consequents): rule
        for rule in rules.format_rules_as_text(few_rules).collect()
    }
    assert len(actual) == 12
    metrics = [actual["c", "a|b"][name] for name in rules.RULE_METRICS]
    assert metrics == pytest.approx([0.6, 0.6, 0.4, 2 / 3, 10 / 9, 0.04, 1.2])
    assert actual["c", "a"].conviction is None


def test_recommendations_exclude_items_already_in_cart(spark, few_rules):
    carts = [
        (1, 5, ["c", "c ", None]),
        (2, 1, ["c"]),
        (3, 5, ["a", "b", "c"]),
        (4, 5, ["d"]),
    ]
    requests = literal_table(
        spark, carts, "request_id bigint, top_n int, cart array<string>"
    )
    expected = [(1, 1, "a", 1.0), (1, 2, "b", 2 / 3), (2, 1, "a", 1.0)]
    assert (
        collect_sorted_rows(rules.cart_recommendations(requests, few_rules)) == expected
    )
