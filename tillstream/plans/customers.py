"""Customer analytics: revenue per channel, value scores and recommendations.

All three rank or match rows of a key without gathering the key in one task:
time slices carry the last seen channel forward, value slices carry counts
forward, and product pairs are counted by blocks of products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.time import business_date_of_seconds
from tillstream.functions.values import amount
from tillstream.operators.ordered import visits
from tillstream.session import stored

MONEY = "decimal(38,2)"
DAY_MS = 86_400_000
LAST_PARTITION = 2 ** 31 - 1


def channel_revenue_daily(lifecycle: DataFrame, pages: DataFrame) -> DataFrame:
    """Daily orders, buyers and revenue per channel the buyer last used before ordering.

    Orders are placed among their user's page views and take the latest view at
    or before them; an order without one counts as not attributed.
    """
    views = pages.filter(F.col("uid").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("uid").alias("user_id"), "ts", "kafka_partition", "kafka_offset", "ch", F.lit(True).alias("_view"))
    orders = lifecycle.select(
        "user_id", (F.col("created_ts") * 1000).alias("ts"), F.lit(LAST_PARTITION).alias("kafka_partition"),
        F.lit(0).cast("bigint").alias("kafka_offset"), F.lit(False).alias("_view"), "created_ts", "order_amount")
    tagged = visits(views.unionByName(orders, allowMissingColumns=True), "user_id", is_entry=F.col("_view"),
                    slice_ms=DAY_MS, carry=["ch"])
    return tagged.filter(~F.col("_view")).groupBy(
        business_date_of_seconds("created_ts").alias("day"), F.col("_visit").isNotNull().alias("attributed"),
        F.col("_visit.entry_ch").alias("ch")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum(amount("order_amount")).cast(MONEY).alias("order_amount"))


def _group_bounds(values: DataFrame, groups: int, slice_width: int = 1000) -> DataFrame:
    """One row: a map from each ``measure`` to the values that bound its equal groups.

    A value exceeds the k-th bound exactly when at least k/``groups`` of all values
    are smaller.  Values are counted, then summed in order inside slices of
    ``slice_width``, which hold a bounded number of two-digit decimals each; one row
    per slice carries the sums of the slices before it.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "_slice", F.floor(F.col("value") / slice_width))
    inside = Window.partitionBy("measure", "_slice").orderBy("value")
    of_measure = Window.partitionBy("measure")
    slices = counts.groupBy("measure", "_slice").agg(F.sum("n").alias("_n")).select(
        "measure", "_slice", F.sum("_n").over(of_measure).alias("total"),
        (F.sum("_n").over(of_measure.orderBy("_slice")) - F.col("_n")).alias("_before"))
    upto = F.col("_before") + F.col("_upto")
    ranked = counts.withColumn("_upto", F.sum("n").over(inside)).join(slices, ["measure", "_slice"])
    bounds = ranked.select("measure", "value", F.explode(F.filter(
        F.sequence(F.lit(1), F.lit(groups - 1)), lambda k: (k * F.col("total") > (upto - F.col("n")) * groups)
        & (k * F.col("total") <= upto * groups))))
    per_measure = bounds.groupBy("measure").agg(F.collect_list("value").alias("bounds"))
    return per_measure.agg(F.map_from_entries(F.collect_list(F.struct("measure", "bounds"))))


def user_value_scores(lifecycle: DataFrame, groups: int = 5) -> DataFrame:
    """Per paying user: last paid day, orders and amount, each scored from 1 to
    ``groups`` by the share of users with a smaller value."""
    paid = lifecycle.filter(F.col("user_id").isNotNull() & F.col("paid_ts").isNotNull())
    users = paid.groupBy("user_id").agg(
        business_date_of_seconds(F.max("paid_ts")).alias("last_paid_date"), F.count(F.lit(1)).alias("orders"),
        F.sum(amount("order_amount")).cast(MONEY).alias("amount"))
    measures = {"recency": F.unix_date("last_paid_date"), "frequency": F.col("orders"), "amount": F.col("amount")}
    bounds = _group_bounds(users.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast(MONEY).alias("value"))
        for name, value in measures.items()]))), groups).scalar()

    def score(name: str) -> Column:
        passed = F.filter(F.col("_bounds")[name], lambda bound: measures[name].cast(MONEY) > bound)
        return (1 + F.size(passed)).alias(f"{name}_score")

    return users.withColumn("_bounds", bounds).select(
        "user_id", "last_paid_date", "orders", "amount", *[score(name) for name in measures])


def _shared_buyers(bought: DataFrame, block: int) -> DataFrame:
    """How many buyers two products share, each pair of products once.

    Products are dealt into blocks of about ``block``.  For two blocks, one task gets every
    buyer's products in them and counts all their pairs, so lists of products move between
    tasks and pairs don't.
    """
    blocks = max(1, -(-bought.select("sku_id").distinct().count() // block))
    lists = bought.groupBy("user_id", F.pmod(F.xxhash64("sku_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("sku_id", "buyers")).alias("products"))
    others = lists.select("user_id", F.col("block").alias("other_block"), F.col("products").alias("others"))
    met = lists.join(others, "user_id").filter(
        "block < other_block OR (block = other_block AND size(products) > 1)").drop("user_id")
    pairs = (met.repartition("block", "other_block")
             .select("block", "other_block", "others", F.inline("products"))
             .select("block", "other_block", "sku_id", "buyers", F.inline("others").alias("other_id", "other_buyers"))
             .filter("block < other_block OR sku_id < other_id"))
    return pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("common")).drop("block", "other_block")


def _within_reach(bought: DataFrame, similar: DataFrame, k: int) -> DataFrame:
    """The similar products among which each buyer's ``k`` best new ones are.

    A buyer of n products looks at the first k + n - 1 products similar to each of them:
    at most n - 1 of these are the buyer's own, and the others come before all later ones.
    """
    nearest = Window.partitionBy("source").orderBy(F.desc("score"), F.desc("popularity"), "target")
    # The number of binary digits is a join key, so that a short look doesn't meet a long list.
    placed = similar.withColumn("place", F.row_number().over(nearest)).withColumn("digits", F.length(F.bin("place")))
    looks = bought.join(bought.groupBy("user_id").agg((F.count(F.lit(1)) + k - 1).alias("upto")), "user_id").select(
        "user_id", F.col("sku_id").alias("source"), "upto",
        F.explode(F.sequence(F.lit(1), F.length(F.bin("upto")))).alias("digits"))
    return looks.join(placed, ["source", "digits"]).filter("place <= upto")


def product_recommendations(details: DataFrame, k: int = 10, least_common: int = 2, block: int = 250) -> DataFrame:
    """Each buyer's ``k`` best products not yet ordered, by shared buyers.

    Two products are as similar as the share of their joint buyers who ordered
    both; fewer than ``least_common`` such buyers count as none.
    """
    every = stored(details.select("user_id", "sku_id").dropna().distinct(), "bought")
    buyers = every.groupBy("sku_id").agg(F.count(F.lit(1)).alias("buyers")).filter(F.col("buyers") >= least_common)
    bought = stored(every.join(buyers, "sku_id"), "bought-by-several")
    common = _shared_buyers(bought, block).filter(F.col("common") >= least_common)
    score = F.col("common") / (F.col("buyers") + F.col("other_buyers") - F.col("common"))

    def way(source: str, target: str, popularity: str) -> Column:
        return F.struct(F.col(source).alias("source"), F.col(target).alias("target"),
                        score.alias("score"), F.col(popularity).alias("popularity"))

    similar = common.select(F.inline(F.array(way("sku_id", "other_id", "other_buyers"),
                                             way("other_id", "sku_id", "buyers"))))
    candidates = (_within_reach(bought, similar, k)
                  .groupBy("user_id", F.col("target").alias("sku_id"))
                  .agg(F.max("score").alias("score"), F.max("popularity").alias("popularity"))
                  .join(bought, ["user_id", "sku_id"], "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("popularity"), "sku_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "sku_id", "score")
