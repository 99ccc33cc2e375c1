"""Tests for shuffle volume during ALS training."""

from tests.shuffles import get_shuffle_write_bytes
from tillwise.operators import factors


def test_extra_iteration_does_not_shuffle_factors_per_purchase(spark):
    num_purchases, shuffle_bytes = 200_000, []
    matrix = spark.range(num_purchases).selectExpr(
        "id DIV 400 AS customer_id",
        "string(id % 400) AS stock_code",
        "1 + pmod(hash(id), 3) AS quantity",
    )
    for iterations in (1, 2):
        bytes_before = get_shuffle_write_bytes(spark)
        factors.fit_als_factors(matrix, rank=8, iterations=iterations)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < 12 * num_purchases
