"""Streaming jobs that serve storefront recommendations and attribute purchases to served lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwise.functions.dates import day_interval
from tillwise.functions.text import join_codes
from tillwise.operators import attribution, cleaning, collaborative, lists, serving
from tillwise.operators.moments import min_timestamp
from tillwise.operators.ranking import UNLIMITED
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.batched import AppendTable, KeyedTable
from tillwise.sources.scratch import materialize, read_stored, scope
from tillwise.sources.store import Store
from tillwise.sources.tables import stream_table
from tillwise.streaming.runner import run_stream, deduplicate_stream

_ENTRY_SCHEMA = "source string, list_key string, rec_rank int, recommended string, min_length int, digits int"


def stream_product_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    longest: int = UNLIMITED,
) -> DataFrame:
    """Serve product-page requests with precomputed similar and "also bought" recommendations.

    Requests can ask for any list length, so lists are stored in full by default, which is quadratic in
    the largest number of products bought by one customer. Set ``longest`` if the maximum length is known.
    Entries are partitioned by the digit count of ``min_length``, the shortest list that includes them,
    so each batch can prune partitions beyond its largest ``top_n``.
    """
    store = Store(spark, output_dir)
    if not store.has("serving_entries"):
        with scope(spark):
            _write_serving_entries(store, Sales.from_ledger(spark, data_dir), longest)
    entries = read_stored(
        spark, store.path("serving_entries"), StructType.fromDDL(_ENTRY_SCHEMA)
    )
    schema = "request_id bigint, stock_code string, similar_products string, also_bought string"
    table = AppendTable(store, "product_answers", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_requests = materialize(batch_df, spark)
        max_digits = batch_requests.agg(F.max(_count_digits("top_n"))).first()[0]
        responses = serving.product_answers(
            batch_requests, entries.filter(col("digits") <= lit(max_digits))
        )
        table.append(
            responses.withColumns(
                {name: join_codes(name) for name in serving.PRODUCT_LISTS}
            ),
            batch_id,
        )

    product_requests = stream_table(spark, data_dir, "rec_requests").filter(
        col("stock_code").isNotNull()
    )
    valid_requests = deduplicate_stream(
        lists.filter_valid_requests(product_requests, "stock_code"), ["request_id"]
    )
    run_stream(valid_requests, store, table.name, write_batch, every)
    return table.read()


def stream_served_list_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Attribute purchases to lists served in the preceding 30 days, regardless of arrival order.

    Both sides of the join are persisted. Each batch computes outcomes for its new lists and recomputes
    them for earlier lists that its purchases could affect, reading only the relevant time range.
    """
    store = Store(spark, output_dir)
    list_stream = stream_table(spark, data_dir, "served_lists").filter(
        col("customer_id").isNotNull()
    )
    purchase_stream = cleaning.valid_lines(
        stream_table(spark, data_dir, "invoice_feed")
    ).filter(col("stock_code").isNotNull())
    purchase_stream = purchase_stream.select(
        "customer_id", "stock_code", "invoice_date"
    )
    lists_table = AppendTable(store, "seen_lists", list_stream.schema)
    purchases_table = AppendTable(store, "seen_purchases", purchase_stream.schema)
    schema = "list_id bigint, recommender string, products_bought int, first_bought_at timestamp_ntz"
    outcomes_table = KeyedTable(store, "served_list_hits", schema, ["list_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_list = col("list_id").isNotNull()
        pending_lists, purchases = run_concurrently(
            spark,
            lambda: lists_table.append(batch_df.filter(is_list), batch_id),
            lambda: purchases_table.append(
                batch_df.filter(~is_list).select(*purchase_stream.columns).distinct(),
                batch_id,
            ),
        )
        if batch_id > 0:
            lookback_start = min_timestamp(purchases, "invoice_date") - day_interval(
                attribution.WINDOW_DAYS
            )
            recent_lists = lists_table.read(batch_id).filter(
                col("served_at") >= lookback_start
            )
            pending_lists = materialize(
                pending_lists.unionByName(
                    attribution.find_affected_lists(recent_lists, purchases)
                )
            )
            purchases = purchases.unionByName(
                attribution.filter_attributable_purchases(
                    purchases_table.read(batch_id), pending_lists
                )
            )
        outcomes_table.upsert(
            attribution.compute_list_outcomes(pending_lists, purchases), batch_id
        )

    run_stream(
        list_stream.unionByName(purchase_stream, allowMissingColumns=True),
        store,
        outcomes_table.name,
        write_batch,
        every,
    )
    return outcomes_table.read()


def _write_serving_entries(store: Store, sales: Sales, longest: int) -> None:
    rule_entries, similarity_entries = run_concurrently(
        store.spark,
        lambda: lists.rule_entries(
            store.write("serving_rules", sales.rules()), longest
        ),
        lambda: lists.similarity_entries(
            collaborative.similar_items(sales.matrix, longest)
        ),
    )
    entries = rule_entries.unionByName(similarity_entries).withColumn(
        "digits", _count_digits("min_length")
    )
    store.write("serving_entries", entries, ["digits"])


def _count_digits(length: str) -> Column:
    return F.length(col(length).cast("string"))
