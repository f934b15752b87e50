"""Streaming product sales windows over the order-line changelog stream.

Placed lines (the insert version of each line) are summed per 10-second
window of their commit time and product; the window closes when the
watermark passes its end, and product names are joined afterwards from the
static wide product dimension.  Joins and the window aggregate are chained
stateful operators of one query in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import amount
from tillstream.operators.lookups import enrich
from tillstream.plans.summaries import MONEY, SKU_NAMES
from tillstream.streaming.orders import order_changelog_stream


def sku_order_window_stream(changes: DataFrame, base_dic: DataFrame, sku_wide: DataFrame,
                            delay: str = "10 seconds") -> DataFrame:
    lines = order_changelog_stream(changes, base_dic, delay=delay, keep_event_time=True)
    placed = lines.filter((F.col("type") == "insert") & F.col("user_id").isNotNull()
                          & F.col("source_type").isNotNull())
    sums = (placed.groupBy(F.window("_d_time", "10 seconds").alias("_w"), "sku_id").agg(
        F.sum("split_original_amount").cast(MONEY).alias("original_amount"),
        F.sum(amount("split_activity_amount")).cast(MONEY).alias("activity_amount"),
        F.sum(amount("split_coupon_amount")).cast(MONEY).alias("coupon_amount"),
        F.sum(amount("split_total_amount")).cast(MONEY).alias("order_amount")))
    sums = sums.select(F.col("_w.start").alias("stt"), F.col("_w.end").alias("edt"), "sku_id", "original_amount",
                       "activity_amount", "coupon_amount", "order_amount")
    out = enrich(sums, sku_wide, "sku_id", {c: c for c in SKU_NAMES}, "sku_id")
    return out.select("stt", "edt", "sku_id", *SKU_NAMES, "original_amount", "activity_amount", "coupon_amount",
                      "order_amount")
