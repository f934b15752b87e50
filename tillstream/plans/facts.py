"""Detail facts from the database change stream.

Every job starts from ``select_changes``: table and change-type filters reach
the parquet scan, then re-sent copies collapse.  Codes are decoded by an
inner lookup in the dictionary (unknown codes drop the row), which the
planner broadcasts because the dictionary is measured small.

The order-line wide changelog joins each line insert to every version of its
order within 905 s, and to its activity and coupon rows (left joins on the
line id, same band).  It is the shared source of the placed, cancelled and
paid line facts and of the latest-version view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.time import business_date_of_seconds
from tillstream.functions.values import to_decimal
from tillstream.operators.changes import change_delta, data_columns, moves_to, select_changes
from tillstream.operators.lookups import decode
from tillstream.operators.ordered import latest_per_key

ORDER_BAND_S = 905
REFUND_BAND_S = 5

LINE_DATA = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time", "source_type",
             "source_id", "split_total_amount", "split_activity_amount", "split_coupon_amount"]
DETAIL = LINE_DATA + ["split_original_amount", "od_ts", "order_status", "user_id", "province_id",
                      "activity_id", "activity_rule_id", "coupon_id", "coupon_use_id", "row_op_ts"]
CHANGELOG = DETAIL + ["operate_time", "oi_ts", "type", "old"]


def cart_add_detail(db: DataFrame, base_dic: DataFrame) -> DataFrame:
    """New cart rows and quantity increases; ``sku_num`` is the added quantity."""
    carts = change_delta(select_changes(db, "cart_info", ["insert", "update"]), "sku_num", "_added")
    cols = ["id", "user_id", "sku_id", "cart_price", "sku_name", "is_checked", "create_time", "operate_time",
            "is_ordered", "order_time", "source_type", "source_id"]
    rows = carts.select(*data_columns(cols), F.col("_added").alias("sku_num"), "ts")
    decoded = decode(rows, base_dic, "source_type", "dic_name")
    return decoded.select("id", "user_id", "sku_id", "cart_price", "sku_num", "sku_name", "is_checked",
                          "create_time", "operate_time", "is_ordered", "order_time", "dic_name", "source_id", "ts")


def coupon_get_detail(db: DataFrame) -> DataFrame:
    c = select_changes(db, "coupon_use", "insert")
    return c.select(*data_columns(["id", "coupon_id", "user_id", "get_time"]), "ts")


def coupon_order_detail(db: DataFrame) -> DataFrame:
    c = select_changes(db, "coupon_use", "update", where=moves_to("coupon_status", "1402"))
    return c.select(*data_columns(["id", "coupon_id", "user_id", "order_id"]),
                    F.col("data")["using_time"].alias("order_time"), "ts")


def coupon_pay_detail(db: DataFrame) -> DataFrame:
    c = select_changes(db, "coupon_use", "update", where=F.col("data")["used_time"].isNotNull())
    return c.select(*data_columns(["id", "coupon_id", "user_id", "order_id"]),
                    F.col("data")["used_time"].alias("payment_time"), "ts")


def favor_add_detail(db: DataFrame) -> DataFrame:
    f = select_changes(db, "favor_info", "insert")
    return f.select(*data_columns(["id", "user_id", "sku_id", "create_time"]), "ts")


def comment_detail(db: DataFrame, base_dic: DataFrame) -> DataFrame:
    c = select_changes(db, "comment_info", "insert")
    rows = c.select(*data_columns(["id", "user_id", "sku_id", "order_id", "create_time"]),
                    F.col("data")["appraise"].alias("appraise_code"), "ts")
    out = decode(rows, base_dic, "appraise_code", "appraise_name")
    return out.select("id", "user_id", "sku_id", "order_id", "create_time", "appraise_code", "appraise_name", "ts")


def user_register_detail(db: DataFrame) -> DataFrame:
    u = select_changes(db, "user_info", "insert")
    return u.select(F.col("data")["id"].alias("user_id"), F.col("data")["create_time"].alias("create_time"), "ts")


def order_changelog(db: DataFrame, base_dic: DataFrame, band_s: int = ORDER_BAND_S) -> DataFrame:
    """The order-line wide changelog with the order change's topic position
    (``_o_partition``, ``_o_offset``) kept for version ordering."""
    d = select_changes(db, "order_detail", "insert").select(*data_columns(LINE_DATA), F.col("ts").alias("od_ts"))
    act = select_changes(db, "order_detail_activity", "insert").select(
        F.col("data")["order_detail_id"].alias("_a_line"), F.col("ts").alias("_a_ts"),
        *data_columns(["activity_id", "activity_rule_id"]))
    cou = select_changes(db, "order_detail_coupon", "insert").select(
        F.col("data")["order_detail_id"].alias("_c_line"), F.col("ts").alias("_c_ts"),
        *data_columns(["coupon_id", "coupon_use_id"]))
    o = select_changes(db, "order_info", ["insert", "update"]).select(
        F.col("data")["id"].alias("_o_id"), F.col("ts").alias("oi_ts"), "type", "old",
        F.col("kafka_partition").alias("_o_partition"), F.col("kafka_offset").alias("_o_offset"),
        *data_columns(["order_status", "user_id", "province_id", "operate_time"]))
    lines = (d.join(act, (d["id"] == act["_a_line"]) & (F.abs(act["_a_ts"] - d["od_ts"]) <= band_s), "left")
             .join(cou, (d["id"] == cou["_c_line"]) & (F.abs(cou["_c_ts"] - d["od_ts"]) <= band_s), "left"))
    lines = decode(lines.withColumnRenamed("source_type", "_source_code"), base_dic, "_source_code", "source_type")
    wide = lines.join(o, (lines["order_id"] == o["_o_id"]) & (F.abs(o["oi_ts"] - lines["od_ts"]) <= band_s), "inner")
    original = (to_decimal("order_price") * to_decimal("sku_num")).try_cast("decimal(16,2)")
    return wide.select(*LINE_DATA, original.alias("split_original_amount"), "od_ts", "order_status", "user_id",
                       "province_id", "activity_id", "activity_rule_id", "coupon_id", "coupon_use_id",
                       F.current_timestamp().alias("row_op_ts"), "operate_time", "oi_ts", "type", "old",
                       "_o_partition", "_o_offset")


def order_pre_process(changelog: DataFrame) -> DataFrame:
    return changelog.select(*CHANGELOG)


def order_detail(changelog: DataFrame) -> DataFrame:
    """Placed lines: the insert version of each line."""
    return changelog.filter(F.col("type") == "insert").select(*DETAIL)


def order_cancel_detail(changelog: DataFrame) -> DataFrame:
    """Lines of orders that moved to cancelled (1003)."""
    cancelled = changelog.filter((F.col("type") == "update") & (F.col("order_status") == "1003")
                                 & F.col("old")["order_status"].isNotNull())
    return cancelled.select(*DETAIL, "operate_time", "oi_ts")


def latest_lines(changelog: DataFrame) -> DataFrame:
    """Per line id, the changelog row of the latest order version (topic order breaks ties)."""
    return latest_per_key(changelog.drop("old"), ["id"], ["oi_ts", "_o_partition", "_o_offset"])


def order_detail_latest(changelog: DataFrame) -> DataFrame:
    return latest_lines(changelog).select(*DETAIL, "operate_time", "oi_ts", "type")


def payment_success_detail(db: DataFrame, changelog: DataFrame, base_dic: DataFrame,
                           band_s: int = ORDER_BAND_S) -> DataFrame:
    """Paid lines: latest line version with the earliest successful payment of its order."""
    paid = select_changes(db, "payment_info", "update", where=F.col("data")["payment_status"] == "1602").select(
        F.col("data")["order_id"].alias("_p_order"), F.col("ts").alias("_p_ts"),
        F.struct(F.col("ts").alias("ts"), "kafka_partition", "kafka_offset",
                 F.col("data")["payment_type"].alias("payment_type"),
                 F.col("data")["create_time"].alias("pay_time")).alias("_p"))
    latest = latest_lines(changelog)
    lines = latest.select("id", "order_id", "od_ts")
    matched = lines.join(paid, (lines["order_id"] == paid["_p_order"])
                         & (F.abs(paid["_p_ts"] - lines["od_ts"]) <= band_s), "inner")
    first_pay = matched.groupBy(F.col("id").alias("_pid")).agg(F.min("_p").alias("_p"))
    out = latest.join(first_pay, latest["id"] == first_pay["_pid"], "inner")
    out = out.select("*", F.col("_p.payment_type").alias("_pay_code"), F.col("_p.pay_time").alias("pay_time"))
    out = decode(out, base_dic, "_pay_code", "payment_type")
    return out.select(*DETAIL, "operate_time", "oi_ts", "payment_type", "pay_time")


def order_refund_detail(db: DataFrame, base_dic: DataFrame, band_s: int = REFUND_BAND_S) -> DataFrame:
    """Refund requests joined to their order's move to refunding (1005)."""
    r = select_changes(db, "order_refund_info", "insert")
    o = select_changes(db, "order_info", "update", where=moves_to("order_status", "1005")).select(
        F.col("data")["id"].alias("_o_id"), F.col("ts").alias("_o_ts"),
        F.col("data")["province_id"].alias("province_id"))
    j = r.join(o, (r["data"]["order_id"] == o["_o_id"]) & (F.abs(o["_o_ts"] - r["ts"]) <= band_s), "inner")
    rows = j.select(*data_columns(["id", "user_id", "order_id", "sku_id"]), "province_id",
                    F.col("data")["create_time"].alias("create_time"),
                    F.col("data")["refund_type"].alias("refund_type_code"),
                    F.col("data")["refund_reason_type"].alias("refund_reason_type_code"),
                    *data_columns(["refund_reason_txt", "refund_num", "refund_amount"]), "ts")
    rows = decode(rows, base_dic, "refund_type_code", "refund_type_name")
    rows = decode(rows, base_dic, "refund_reason_type_code", "refund_reason_type_name")
    return rows.select("id", "user_id", "order_id", "sku_id", "province_id", "create_time", "refund_type_code",
                       "refund_type_name", "refund_reason_type_code", "refund_reason_type_name",
                       "refund_reason_txt", "refund_num", "refund_amount", "ts")


def refund_payment_success(db: DataFrame, base_dic: DataFrame, band_s: int = ORDER_BAND_S) -> DataFrame:
    """Succeeded refund payments matched to the order's move to refunded and the refund row."""
    p = select_changes(db, "refund_payment", "update", where=moves_to("refund_status", "0702"))
    o = select_changes(db, "order_info", "update", where=moves_to("order_status", "1006")).select(
        F.col("data")["id"].alias("_o_id"), F.col("ts").alias("_o_ts"),
        F.col("data")["user_id"].alias("user_id"), F.col("data")["province_id"].alias("province_id"))
    f = select_changes(db, "order_refund_info", "update", where=moves_to("refund_status", "0702")).select(
        F.col("data")["order_id"].alias("_f_order"), F.col("data")["sku_id"].alias("_f_sku"),
        F.col("ts").alias("_f_ts"), F.col("data")["refund_num"].alias("refund_num"))
    j = p.join(o, (p["data"]["order_id"] == o["_o_id"]) & (F.abs(o["_o_ts"] - p["ts"]) <= band_s), "inner")
    j = j.join(f, (j["data"]["order_id"] == f["_f_order"]) & (j["data"]["sku_id"] == f["_f_sku"])
               & (F.abs(f["_f_ts"] - j["ts"]) <= band_s), "inner")
    rows = j.select(*data_columns(["id"]), "user_id", *data_columns(["order_id", "sku_id"]), "province_id",
                    F.col("data")["payment_type"].alias("payment_type_code"),
                    F.col("data")["callback_time"].alias("callback_time"), "refund_num",
                    F.col("data")["total_amount"].alias("refund_amount"), "ts")
    rows = decode(rows, base_dic, "payment_type_code", "payment_type_name")
    return rows.select("id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
                       "payment_type_name", "callback_time", "refund_num", "refund_amount", "ts")


def user_first_order(details: DataFrame) -> DataFrame:
    """Per user: first order day, that day's first order id and distinct orders."""
    rows = details.filter(F.col("user_id").isNotNull())
    agg = rows.groupBy("user_id").agg(
        F.min(F.struct("od_ts", F.col("order_id").try_cast("decimal(38,0)").alias("n"),
                       F.col("order_id").alias("order_id"))).alias("_f"),
        F.count_distinct("order_id").alias("orders"))
    return agg.select("user_id", business_date_of_seconds(F.col("_f.od_ts")).alias("first_order_date"),
                      F.col("_f.order_id").alias("first_order_id"), "orders")

