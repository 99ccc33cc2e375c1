"""Tests for the large-data code paths of quantiles, rankings, joins and connected components against brute force."""

import random
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from tests.support import collect_sorted_rows
from tillwise.operators import components, joins, quantiles, splits
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import top_per_group, top_rows
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import literal_table

SAMPLES = {
    "long tail": np.random.default_rng(1).lognormal(0, 8, 3000),
    "both signs": np.random.default_rng(2).normal(0, 1e-6, 3000),
    "a third equal": np.append(
        np.random.default_rng(3).normal(5, 1e-3, 2000), [5.0] * 1000
    ),
    "last bits differ": 0.3
    + np.random.default_rng(4).integers(0, 9, 3000) * np.spacing(0.3),
    "one value": np.array([7.0]),
}


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS_PER_SPLIT", 16)
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    rows = [
        (name, value)
        for name, values in SAMPLES.items()
        for value in [*values.tolist(), None]
    ]
    df = literal_table(spark, rows, "name string, x double")
    actual = quantiles.exact_quantiles(df, col("x"), probabilities, group=col("name"))
    for name, values in SAMPLES.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-11, err_msg=name
        )


def test_holdout_has_exact_size_and_lowest_hashes(spark):
    customers_df = spark.range(30_000).toDF("customer_id")
    expected_ids = sorted(
        range(30_000),
        key=lambda customer_id: md5(f"42:{customer_id}".encode()).hexdigest(),
    )[:6000]
    assert collect_sorted_rows(customers_df.filter(splits.held_out(customers_df))) == [
        (customer_id,) for customer_id in sorted(expected_ids)
    ]


@pytest.mark.parametrize("n", [3, 1500, 2**31 - 1])
def test_top_n_rankings_support_any_limit(spark, n):
    numbers_df = spark.range(4000).selectExpr("id % 2 AS parity", "id")
    descending = range(3999, -1, -1)
    expected_per_group = [
        (number % 2, number, index // 2 + 1)
        for index, number in enumerate(descending)
        if index // 2 < n
    ]
    assert collect_sorted_rows(
        top_per_group(numbers_df, ["parity"], [-col("id")], n)
    ) == sorted(expected_per_group)
    expected_overall = [
        (rank, number % 2, number) for rank, number in enumerate(descending[:n], 1)
    ]
    assert (
        collect_sorted_rows(top_rows(numbers_df, [-col("id")], n)) == expected_overall
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of its keys are 0 and a third are null) and a lookup table."""
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return materialize(skewed_df), spark.range(1000).selectExpr(
        "id DIV 2 AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, salted_joins, how):
    skewed_df, lookup_df = skewed
    assert collect_sorted_rows(
        lookup(skewed_df, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_salting_balances_partition_sizes(skewed, salted_joins, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = lookup(*skewed, ["key"], ["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_filter_by_batch_keys_is_exact_even_when_filter_is_saturated(
    spark, skewed, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    history_df = skewed[0]
    batch_df = skewed[1].selectExpr("int(key) AS key")
    assert collect_sorted_rows(
        joins.filter_by_batch_keys(history_df, batch_df, ["key"])
    ) == collect_sorted_rows(history_df.join(batch_df, "key", "left_semi"))


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(5).sample(range(300), 300)
    leaves = range(301, 450)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(300, leaf) for leaf in leaves],
        (998, 999),
    ]
    labels_df = components.connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    )
    groups_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert collect_sorted_rows(groups_df) == [
        (sorted(chain),),
        ([300, *leaves],),
        ([998, 999],),
    ]
