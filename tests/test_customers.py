"""Customer analytics against their reference SQL."""

from decimal import Decimal

import pytest

from tillstream import jobs
from tillstream.plans import customers, customers_sql

from .support import compare, duck


@pytest.mark.parametrize("name", ["channel_revenue_daily", "user_value_scores", "product_recommendations"])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    compare(getattr(jobs, name)(spark, source), duck(source), getattr(customers_sql, name.upper() + "_SQL"))


def test_recommendations_of_hand_made_orders(spark):
    rows = [("u1", "a"), ("u1", "b"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u3", "a"), ("u4", None), (None, "a")]
    orders = spark.createDataFrame(rows, "user_id string, sku_id string")
    assert [tuple(r) for r in customers.product_recommendations(orders).collect()] == [("u3", 1, "b", 2 / 3)]


def test_long_product_lists_give_the_same_recommendations(spark):
    orders = spark.range(40).selectExpr("id % 7 AS u", "explode(sequence(id, id + id % 5 * 3)) AS s").selectExpr(
        "string(u) AS user_id", "string(s) AS sku_id")
    whole, split = (sorted(map(tuple, customers.product_recommendations(orders, block=n).collect())) for n in (1_000, 3))
    assert whole and whole == split


def test_buyers_of_few_products_look_at_few_similar_ones(spark):
    bought = spark.range(100).selectExpr("string(id) AS user_id", "'0' AS sku_id")
    similar = spark.range(1, 501).selectExpr("'0' AS source", "string(id) AS target", "1 / id AS score", "2L AS popularity")
    seen = customers._within_reach(bought, similar, k=10)
    assert seen.count() == 100 * 10
    assert {int(r.target) for r in seen.select("target").distinct().collect()} == set(range(1, 11))


def test_equal_values_score_alike(spark):
    rows = [(str(u), day * 86_400, Decimal(10)) for u, day in enumerate([1, 1, 1, 1, 2, 2, 3, 4, 5, 5])]
    paid = spark.createDataFrame(rows, "user_id string, paid_ts bigint, order_amount decimal(16,2)")
    got = sorted((int(r.user_id), r.recency_score, r.frequency_score, r.amount_score)
                 for r in customers.user_value_scores(paid).collect())
    assert got == [(u, s, 1, 1) for u, s in enumerate([1, 1, 1, 1, 3, 3, 4, 4, 5, 5])]
