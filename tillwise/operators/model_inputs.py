"""Classifier feature preprocessing: selection, encoding and scaling are fitted once and reused for all scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillwise.operators.joins import lookup
from tillwise.operators.splits import TRAIN
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import literal_table

# Invoice count and purchase rate are excluded to prevent label leakage.
NUMERIC_INPUTS = (
    "items",
    "unique_products",
    "total_spend",
    "avg_line_value",
    "recency_days",
    "tenure_days",
)
DEFAULT_COLUMNS = (*NUMERIC_INPUTS, "country")
COUNTRY_PREFIX = "Country_"

_INPUTS_SCHEMA = (
    "position int, feature string, country string, mean double, deviation double"
)


class NumericFeature(NamedTuple):
    """A numeric feature and its training statistics. ``mean`` is None if there are no training rows."""

    feature: str
    mean: float | None
    deviation: float


@dataclass(frozen=True)
class ModelInputs:
    """A model's ``width`` input features: numeric features followed by one-hot country indicators.

    Country is free text, so ``indicators`` is kept as a DataFrame. An unseen country encodes as all zeros.
    """

    numbers: tuple[NumericFeature, ...]
    indicators: DataFrame
    width: int

    @classmethod
    def fit(
        cls, customers: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS
    ) -> ModelInputs:
        """Fit means and population standard deviations on the ``train`` split, replacing a deviation of 0 with 1.

        If ``columns`` includes ``country``, every country in either split gets an indicator, except
        the first in sort order, which is the reference category and encodes as all zeros.
        """
        spark = customers.sparkSession
        numeric_columns = [name for name in columns if name != "country"]

        def fit_indicators() -> tuple[DataFrame, int]:
            if "country" not in columns:
                return literal_table(spark, [], _INPUTS_SCHEMA), 0
            df = materialize(
                _build_country_indicators(
                    customers, first_position=len(numeric_columns)
                )
            )
            return df, df.count()

        numeric_features, (indicators, indicator_count) = run_concurrently(
            spark,
            lambda: _fit_numeric_features(customers, numeric_columns),
            fit_indicators,
        )
        return cls(
            numeric_features, indicators, len(numeric_features) + indicator_count
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> ModelInputs:
        """Deserialise the output of ``to_table``."""
        numeric_rows = sorted(
            df.filter("country IS NULL")
            .select("position", *NumericFeature._fields)
            .collect()
        )
        indicators = materialize(
            df.filter("country IS NOT NULL").select(
                "position", "country", *NumericFeature._fields
            )
        )
        return cls(
            tuple(NumericFeature(*row[1:]) for row in numeric_rows),
            indicators,
            df.count(),
        )

    def to_table(self) -> DataFrame:
        """Serialise to one row per feature, with its zero-based ``position``."""
        rows = [
            (position, name, None, *stats)
            for position, (name, *stats) in enumerate(self.numbers)
        ]
        return literal_table(
            self.indicators.sparkSession, rows, _INPUTS_SCHEMA
        ).unionByName(self.indicators)

    def prepared(self, customers: DataFrame) -> DataFrame:
        """Add an ``inputs`` struct: standardised ``numbers`` plus the active indicator's ``position`` and ``value``.

        Indicators are scaled but not centred, which preserves sparsity. Skipping the centring has
        no effect on a tree or on a regression with an intercept.
        """
        numeric_values = array(*self._standardised_numbers()).cast("array<double>")
        inputs = struct(
            numeric_values.alias("numbers"),
            "position",
            (1 / col("deviation")).alias("value"),
        )
        return self._with_indicator(customers).select(
            *customers.columns, inputs.alias("inputs")
        )

    def values(self, inputs: Column) -> Column:
        """Convert a prepared ``inputs`` struct to a dense array of length ``width``."""
        zero_padded = concat(
            inputs["numbers"], array_repeat(lit(0.0), self.width - len(self.numbers))
        )
        return coalesce(
            replace_array_element(zero_padded, inputs["position"], inputs["value"]),
            zero_padded,
        )

    def compact_matrix(self, customers: DataFrame) -> DataFrame:
        """Return the standardised features as columns, including only the active country indicator."""
        country_columns = col("feature").alias("country_feature"), expr(
            "(1 - coalesce(mean, 0)) / deviation AS country_z"
        )
        return self._with_indicator(customers).select(
            "customer_id", "side", *self._standardised_numbers(), *country_columns
        )

    def drift(self, customers: DataFrame) -> DataFrame:
        """Return each feature's unscaled ``train_mean`` and its ``current_mean`` over ``customers``."""
        numeric_columns = [numeric.feature for numeric in self.numbers]
        customer_count, *means = customers.agg(
            count("*"), *map(avg, numeric_columns)
        ).first()
        country_share = try_divide(coalesce("count", lit(0)), lit(customer_count))
        numeric_mean = when(
            col("country").isNull(), lit(means).cast("array<double>")[col("position")]
        )
        return (
            self.to_table()
            .join(customers.groupBy("country").count(), "country", "left")
            .select(
                "feature",
                col("mean").alias("train_mean"),
                numeric_mean.otherwise(country_share).alias("current_mean"),
            )
        )

    def _with_indicator(self, customers: DataFrame) -> DataFrame:
        if self.width == len(self.numbers):
            null_columns = {
                field.name: lit(None).cast(field.dataType)
                for field in self.indicators.drop("country").schema
            }
            return customers.withColumns(null_columns)
        return lookup(
            customers, self.indicators, ["country"], spread_by=["customer_id"]
        )

    def _standardised_numbers(self) -> list[Column]:
        return [
            ((col(name) - (mean or 0)) / stddev).alias(f"{name}_z")
            for name, mean, stddev in self.numbers
        ]


def replace_array_element(values: Column, position: Column, value: Column) -> Column:
    """Replace the array element at the zero-based ``position``. Return null if ``position`` is null."""
    return concat(
        F.slice(values, 1, position),
        array(value),
        F.slice(values, position + 2, size(values)),
    )


def _fit_numeric_features(
    customers: DataFrame, columns: Sequence[str]
) -> tuple[NumericFeature, ...]:
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in columns]
    stats = (
        customers.filter(col("side") == TRAIN).agg(*stat_exprs).first()
        if columns
        else []
    )
    return tuple(
        NumericFeature(name, mean, stddev or 1.0)
        for name, (mean, stddev) in zip(columns, stats, strict=True)
    )


def _build_country_indicators(customers: DataFrame, first_position: int) -> DataFrame:
    """Build the indicator table. Countries are indexed in a single row, which is no wider than a feature vector."""
    counts = customers.groupBy("country").agg(
        count_if(col("side") == TRAIN).alias("own")
    )
    sorted_countries = expr(
        "sort_array(collect_list(struct(country, own)) FILTER (WHERE country IS NOT NULL)) AS named"
    )
    indexed_countries = counts.agg(
        sorted_countries, F.sum("own").alias("everyone")
    ).select("everyone", posexplode("named"))
    share = try_divide(col("col.own"), col("everyone"))
    return indexed_countries.filter("pos > 0").select(
        (col("pos") + first_position - 1).alias("position"),
        concat(lit(COUNTRY_PREFIX), "col.country").alias("feature"),
        "col.country",
        share.alias("mean"),
        when((share > 0) & (share < 1), sqrt(share * (1 - share)))
        .otherwise(1.0)
        .alias("deviation"),
    )
