"""Streaming form of the order-line wide changelog.

The change stream gets an event-time watermark on its commit time; each
table's changes become one side of a stream-stream join.  Line inserts are
left-joined to their activity and coupon rows and inner-joined to every
version of their order, each within a time band of ``band_s`` seconds, so
Spark keeps join state only as long as the band and the watermark need and
emits a line without activity or coupon once the band has passed.  Copies
re-sent within the watermark collapse before the joins.  The dictionary
lookup is a stream-static join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.changes import ENVELOPE, data_columns
from tillstream.operators.lookups import decode
from tillstream.plans.facts import CHANGELOG, LINE_DATA


def _side(changes: DataFrame, table: str, types: list[str], time_col: str, delay: str) -> DataFrame:
    rows = changes.filter((F.col("table") == table) & F.col("type").isin(types))
    rows = rows.withColumn(time_col, F.timestamp_seconds("ts")).withWatermark(time_col, delay)
    keyed = rows.withColumn("_data_key", F.to_json("data")).withColumn("_old_key", F.to_json("old"))
    return keyed.dropDuplicatesWithinWatermark([*ENVELOPE, "_data_key", "_old_key"]).drop("_data_key", "_old_key")


def _within(a: str, b: str, band_s: int):
    return F.expr(f"{a} BETWEEN {b} - INTERVAL {band_s} SECONDS AND {b} + INTERVAL {band_s} SECONDS")


def order_changelog_stream(changes: DataFrame, base_dic: DataFrame, band_s: int = 905,
                           delay: str = "10 seconds", keep_event_time: bool = False) -> DataFrame:
    """The changelog rows; ``keep_event_time`` also keeps the line's watermarked
    commit time ``_d_time`` for windowing downstream."""
    d = _side(changes, "order_detail", ["insert"], "_d_time", delay).select(
        *data_columns(LINE_DATA), F.col("ts").alias("od_ts"), "_d_time")
    act = _side(changes, "order_detail_activity", ["insert"], "_a_time", delay).select(
        F.col("data")["order_detail_id"].alias("_a_line"), "_a_time",
        *data_columns(["activity_id", "activity_rule_id"]))
    cou = _side(changes, "order_detail_coupon", ["insert"], "_c_time", delay).select(
        F.col("data")["order_detail_id"].alias("_c_line"), "_c_time",
        *data_columns(["coupon_id", "coupon_use_id"]))
    o = _side(changes, "order_info", ["insert", "update"], "_o_time", delay).select(
        F.col("data")["id"].alias("_o_id"), F.col("ts").alias("oi_ts"), "type", "old", "_o_time",
        *data_columns(["order_status", "user_id", "province_id", "operate_time"]))
    lines = d.join(act, (F.col("id") == F.col("_a_line")) & _within("_a_time", "_d_time", band_s), "leftOuter")
    lines = lines.join(cou, (F.col("id") == F.col("_c_line")) & _within("_c_time", "_d_time", band_s), "leftOuter")
    lines = decode(lines.withColumnRenamed("source_type", "_source_code"), base_dic, "_source_code", "source_type")
    wide = lines.join(o, (F.col("order_id") == F.col("_o_id")) & _within("_o_time", "_d_time", band_s), "inner")
    original = (F.col("order_price").try_cast("decimal(16,2)") * F.col("sku_num").try_cast("decimal(16,2)"))
    out = wide.withColumn("split_original_amount", original.try_cast("decimal(16,2)")).withColumn(
        "row_op_ts", F.current_timestamp())
    return out.select(*CHANGELOG, *(["_d_time"] if keep_event_time else []))
