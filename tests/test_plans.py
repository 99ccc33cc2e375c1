"""Tests for physical plan and scratch storage properties that matter on a cluster."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import SLOW_PLAN_NODE_PATTERN, get_formatted_plan
from tillwise.catalog import get_retail_jobs
from tillwise.sources import scratch

PLANNED_JOBS = [
    "country_popularity_requests",
    "hybrid_request_serving",
    "user_based_recommendations",
    "best_recommender",
    "approx_similar_items",
    "incremental_similar_items",
]


@pytest.fixture
def plan_of(spark, small_shop):
    return lambda name: get_formatted_plan(get_retail_jobs()[name](spark, small_shop))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("popularity_global")
    [pushed_filters], [read_schema] = re.findall(
        r"PushedFilters: (.*)", plan
    ), re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "IsNotNull(customer_id)" in pushed_filters
    )
    assert "description" not in read_schema and "country" not in read_schema


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("customer_purchase_summary")
    )


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plans_avoid_non_equi_joins_and_row_at_a_time_udfs(
    plan_of, written_plans, name
):
    final_plan = plan_of(name)
    assert written_plans and not any(
        SLOW_PLAN_NODE_PATTERN.search(plan)
        for plan in [final_plan, *written_plans.values()]
    )


def test_similarity_pairs_are_written_once_without_broadcast_joins(
    plan_of, written_plans, salted_joins
):
    plan_of("item_similarity_matrix")
    pair_tables = [
        Path(path).name for path, plan in written_plans.items() if "similarity#" in plan
    ]
    assert pair_tables == ["item_similarity_matrix"]


def test_monthly_merge_pushes_down_date_range_and_prefilters_history(
    plan_of, written_plans
):
    plan_of("merge_feed_into_customers")
    plans = {Path(path).parent.name: plan for path, plan in written_plans.items()}
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sent_at.*LessThan\(sent_at",
        plans["customer_messages"],
    )
    assert all(
        "filter_bits" in plans[name]
        for name in ("customer_messages", "customer_totals")
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        file = Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not file.exists()
