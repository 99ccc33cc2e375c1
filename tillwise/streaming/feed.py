"""Streaming jobs for the invoice feed, which can contain late, out-of-order and duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, lit, size, when

from tillwise.functions import stages
from tillwise.functions.dates import week_start
from tillwise.functions.text import join_codes
from tillwise.operators import baskets, cleaning, popularity
from tillwise.operators.ranking import DEFAULT_TOP_N, top_per_group
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.batched import AppendTable, KeyedTable
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import literal_table, read_invoice_lines, stream_table
from tillwise.streaming.runner import run_stream, deduplicate_stream


def stream_clean_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the feed, quarantine invalid lines, and flag outliers using the ledger's threshold.

    The threshold is persisted on the first run so that it stays consistent across restarts.
    """
    store = Store(spark, output_dir)

    def build_threshold_table() -> DataFrame:
        ledger_threshold = cleaning.compute_outlier_threshold(
            cleaning.valid_lines(read_invoice_lines(spark, data_dir))
        )
        return literal_table(spark, [[ledger_threshold]], "threshold double")

    threshold = store.read_or_write("outlier_threshold", build_threshold_table).first()[
        "threshold"
    ]

    def clean_lines(df: DataFrame) -> DataFrame:
        return (
            cleaning.valid_lines(df)
            .withColumn("is_outlier", cleaning.is_outlier(threshold))
            .drop("sent_at")
        )

    def get_rejects(df: DataFrame) -> DataFrame:
        return df.withColumn("rule_name", cleaning.first_failed_rule()).filter(
            col("rule_name").isNotNull()
        )

    messages = deduplicate_stream(
        stream_table(spark, data_dir, "invoice_feed"), ["message_id"]
    )
    clean_table = AppendTable(store, "clean_feed", clean_lines(messages).schema)
    rejects_table = AppendTable(
        store, "rejected_messages", get_rejects(messages).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df, spark)
        run_concurrently(
            spark,
            lambda: clean_table.append(clean_lines(lines), batch_id),
            lambda: rejects_table.append(get_rejects(lines), batch_id),
        )

    run_stream(messages, store, "clean_feed", write_batch, every)
    return clean_table.read()


def stream_daily_country_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain line count, invoice count and revenue per day and country, including arbitrarily late data.

    Streaming aggregations don't support distinct counts, so each line is exploded into a line event and
    an invoice event keyed by day and country. A single deduplication then ensures each is counted once.
    """
    store = Store(spark, output_dir)
    keys = ["sale_date", "country"]
    is_line = col("is_line")
    events = (
        _stream_valid_lines(spark, data_dir)
        .filter(col("country").isNotNull())
        .withColumn("is_line", explode(lit([True, False])))
        .select(
            col("invoice_date").cast("date").alias("sale_date"),
            "country",
            when(is_line, col("message_id")).alias("message_id"),
            when(~is_line, col("invoice_no")).alias("invoice_no"),
            when(is_line, col("total_price")).alias("total_price"),
        )
    )
    unique_events = deduplicate_stream(events, [*keys, "message_id", "invoice_no"])
    totals = unique_events.groupBy(*keys).agg(
        count("message_id").alias("line_count"),
        count("invoice_no").alias("invoices"),
        F.sum("total_price").alias("revenue"),
    )
    table = KeyedTable(store, "daily_country_revenue", totals.schema, keys)
    run_stream(totals, store, table.name, table.upsert, every)
    return table.read()


def stream_weekly_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the five best-selling products per week and country.

    Quantities only increase, so each batch needs to rank just the previous top products and the updated totals.
    """
    store = Store(spark, output_dir)
    keys = ["week_start", "country"]
    lines = (
        _stream_valid_lines(spark, data_dir)
        .filter(col("country").isNotNull() & col("stock_code").isNotNull())
        .withColumn("week_start", week_start(col("invoice_date")))
        .select("message_id", *keys, "stock_code", "quantity")
    )
    totals = (
        deduplicate_stream(lines, ["message_id"])
        .groupBy(*keys, "stock_code")
        .agg(F.sum("quantity").alias("quantity"))
    )
    schema = "week_start date, country string, rec_rank int, stock_code string, quantity bigint"
    table = KeyedTable(store, "weekly_top_products", schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df, spark)
        previous_top = table.read(batch_id, only=updates.select(*keys).distinct()).drop(
            "rec_rank"
        )
        candidates = (
            previous_top.unionByName(updates)
            .groupBy(*keys, "stock_code")
            .agg(F.max("quantity").alias("quantity"))
        )
        table.upsert(
            top_per_group(
                candidates, keys, popularity.best_seller_sort_keys(), DEFAULT_TOP_N
            ),
            batch_id,
        )

    run_stream(totals, store, table.name, write_batch, every)
    return table.read()


def stream_basket_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate invoice lines into baskets across micro-batches. Baskets are sets, so duplicates are harmless."""
    store = Store(spark, output_dir)
    baskets_df = baskets.build_baskets(
        _stream_valid_lines(spark, data_dir), F.max("sent_at").alias("last_sent_at")
    ).select(
        "invoice_no",
        join_codes("products").alias("products"),
        size("products").alias("product_count"),
        "last_sent_at",
    )
    table = KeyedTable(store, "feed_baskets", baskets_df.schema, ["invoice_no"])
    run_stream(baskets_df, store, table.name, table.upsert, every)
    return table.read()


def stream_stage_promotions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record the invoice that promotes each customer to a new stage. Late-arriving lines correct earlier results.

    Only a customer's first four invoices can trigger a promotion, so state is limited to those. An evicted
    invoice can only re-enter through a line with an earlier timestamp, which is then its correct date.
    """
    store = Store(spark, output_dir)
    keys = ["customer_id"]

    def select_invoice_lines(lines: DataFrame, from_feed: bool) -> DataFrame:
        invoiced_lines = lines.filter(col("invoice_no").isNotNull())
        return invoiced_lines.select(
            *keys, "invoice_no", "invoice_date", lit(from_feed).alias("is_fed")
        )

    ledger_invoices = store.read_or_write(
        "ledger_first_invoices",
        lambda: _get_first_invoices(
            select_invoice_lines(Sales.from_ledger(spark, data_dir).lines, False)
        ),
    )
    state_table = KeyedTable(store, "first_invoices", ledger_invoices.schema, keys)
    schema = (
        "customer_id bigint, stage string, invoice_no string, reached_at timestamp_ntz"
    )
    promotions_table = KeyedTable(store, "stage_promotions", schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_invoices = materialize(_get_first_invoices(batch_df), spark)
        batch_customers = batch_invoices.select(*keys).distinct()
        existing_invoices = ledger_invoices.join(
            batch_customers, keys, "left_semi"
        ).unionByName(state_table.read(batch_id, only=batch_customers))
        first_invoices = state_table.upsert(
            _get_first_invoices(existing_invoices.unionByName(batch_invoices)), batch_id
        )
        promotions = first_invoices.filter(
            col("is_fed") & col("invoices").isin(*stages.STAGE_MIN_INVOICES.values())
        )
        stage_columns = {
            "stage": stages.stage(col("invoices")),
            "reached_at": col("invoice_date"),
        }
        promotions_table.upsert(promotions.withColumns(stage_columns), batch_id)

    run_stream(
        select_invoice_lines(_stream_valid_lines(spark, data_dir), True),
        store,
        promotions_table.name,
        write_batch,
        every,
    )
    return promotions_table.read()


def _stream_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_lines(stream_table(spark, data_dir, "invoice_feed"))


def _get_first_invoices(lines: DataFrame) -> DataFrame:
    """Return each customer's invoices up to the final stage, ranked in ``invoices`` with ledger invoices first."""
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"), bool_and("is_fed").alias("is_fed")
    )
    sort_keys = ["is_fed", "invoice_date", "invoice_no"]
    return top_per_group(
        invoices,
        ["customer_id"],
        sort_keys,
        max(stages.STAGE_MIN_INVOICES.values()),
        "invoices",
    )
