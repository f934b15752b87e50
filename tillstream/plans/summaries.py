"""10-second window summaries.

Each summary is one tumbling-window aggregate over a detail table.  "Daily"
user counts are incremental: a user counts once, in the window of their
first event of the business day, so a day's windows add up to that day's
distinct users.  The first event per user and day is a partial aggregate,
never a per-user sort.  Dimension lookups run after aggregation, on one row
per window and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.time import business_date, local_text_to_millis
from tillstream.functions.values import amount
from tillstream.operators.changes import select_changes
from tillstream.operators.lookups import enrich
from tillstream.operators.ordered import first_per_key, flag_first_ever
from tillstream.operators.windows import tumble, tumble_distinct, union_measures

MONEY = "decimal(38,2)"


def search_keyword_window(tokens: DataFrame) -> DataFrame:
    out = tumble(tokens, "ts", [F.count(F.lit(1)).alias("keyword_count")], [F.col("word").alias("keyword")])
    return out.select("stt", "edt", F.lit("SEARCH").alias("source"), "keyword", "keyword_count")


def traffic_channel_window(pages: DataFrame, visitors: DataFrame) -> DataFrame:
    """Visitors, visits, page views, time on page and bounces by version,
    channel, province and new-visitor flag; ``pages`` carry ``is_bounce``."""
    keys = ["vc", "ch", "ar", "is_new"]
    one = F.lit(1).cast("bigint")
    pv = pages.select(*keys, "ts", one.alias("pv_ct"), F.coalesce("during_time", F.lit(0)).alias("dur_sum"),
                      F.col("last_page_id").isNull().cast("bigint").alias("sv_ct"),
                      F.col("is_bounce").cast("bigint").alias("uj_ct"))
    uv = visitors.select(*keys, "ts", one.alias("uv_ct"))
    measures = ["uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct"]
    rows = union_measures(pv, uv, measures=measures)
    out = tumble(rows, "ts", [F.sum(m).cast("bigint").alias(m) for m in measures], keys)
    return out.select("stt", "edt", *keys, *measures)


def home_detail_uv_window(pages: DataFrame) -> DataFrame:
    views = pages.filter(F.col("page_id").isin("home", "good_detail")).select(
        "mid", "page_id", "ts", "kafka_partition", "kafka_offset").withColumn("_day", business_date("ts"))
    first = first_per_key(views, ["mid", "page_id", "_day"], ["ts", "kafka_partition", "kafka_offset"])
    out = tumble(first, "ts", [F.sum((F.col("page_id") == "home").cast("bigint")).alias("home_uv_ct"),
                               F.sum((F.col("page_id") == "good_detail").cast("bigint")).alias("good_detail_uv_ct")])
    return out.select("stt", "edt", "home_uv_ct", "good_detail_uv_ct")


def user_login_window(logins: DataFrame) -> DataFrame:
    out = tumble(logins, "ts", [F.sum(F.col("is_returning").cast("bigint")).alias("back_ct"),
                                F.count(F.lit(1)).alias("uu_ct")])
    return out.select("stt", "edt", "back_ct", "uu_ct")


def user_register_window(registrations: DataFrame) -> DataFrame:
    timed = registrations.withColumn("_et", local_text_to_millis("create_time")).filter(F.col("_et").isNotNull())
    out = tumble(timed, "_et", [F.count(F.lit(1)).alias("register_ct")])
    return out.select("stt", "edt", "register_ct")


def _first_per_user_day(df: DataFrame, user: str, event_ms: str) -> DataFrame:
    rows = (df.filter(F.col(user).isNotNull()).select(user, F.col(event_ms).alias("_et"))
            .filter(F.col("_et").isNotNull()).withColumn("_day", business_date("_et")))
    return rows.groupBy(user, "_day").agg(F.min("_et").alias("_et"))


def _with_first_day_flag(daily: DataFrame, user: str) -> DataFrame:
    return flag_first_ever(daily, user, "_day", "_new")


def cart_add_uu_window(carts: DataFrame) -> DataFrame:
    timed = carts.withColumn("_ms", F.col("ts") * 1000)
    daily = _first_per_user_day(timed, "user_id", "_ms")
    out = tumble(daily, "_et", [F.count(F.lit(1)).alias("cart_add_uu_ct")])
    return out.select("stt", "edt", "cart_add_uu_ct")


def order_user_window(details: DataFrame) -> DataFrame:
    timed = details.withColumn("_ms", F.col("od_ts") * 1000)
    daily = _with_first_day_flag(_first_per_user_day(timed, "user_id", "_ms"), "user_id")
    out = tumble(daily, "_et", [F.count(F.lit(1)).alias("order_unique_user_count"),
                                F.sum(F.col("_new").cast("bigint")).alias("order_new_user_count")])
    return out.select("stt", "edt", "order_unique_user_count", "order_new_user_count")


def payment_user_window(payments: DataFrame) -> DataFrame:
    timed = payments.withColumn("_ms", local_text_to_millis("pay_time"))
    daily = _with_first_day_flag(_first_per_user_day(timed, "user_id", "_ms"), "user_id")
    out = tumble(daily, "_et", [F.count(F.lit(1)).alias("payment_suc_unique_user_count"),
                                F.sum(F.col("_new").cast("bigint")).alias("payment_suc_new_user_count")])
    return out.select("stt", "edt", "payment_suc_unique_user_count", "payment_suc_new_user_count")


SKU_NAMES = ["sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name", "category3_id", "category3_name",
             "category2_id", "category2_name", "category1_id", "category1_name"]


def sku_sales(details: DataFrame) -> DataFrame:
    """Order amounts and lines per product and window, each line counted once."""
    lines = details.filter(F.col("user_id").isNotNull() & F.col("source_type").isNotNull())
    lines = first_per_key(lines.select("id", "sku_id", "od_ts", "split_original_amount", "split_activity_amount",
                                       "split_coupon_amount", "split_total_amount"), ["id"], ["od_ts"])
    return tumble(lines.withColumn("_ms", F.col("od_ts") * 1000), "_ms", [
        F.sum("split_original_amount").cast(MONEY).alias("original_amount"),
        F.sum(amount("split_activity_amount")).cast(MONEY).alias("activity_amount"),
        F.sum(amount("split_coupon_amount")).cast(MONEY).alias("coupon_amount"),
        F.sum(amount("split_total_amount")).cast(MONEY).alias("order_amount"),
        F.count(F.lit(1)).alias("line_count")], ["sku_id"])


def with_sku_names(sums: DataFrame, sku_wide: DataFrame) -> DataFrame:
    out = enrich(sums, sku_wide, "sku_id", {c: c for c in SKU_NAMES}, "sku_id")
    return out.select("stt", "edt", "sku_id", *SKU_NAMES, "original_amount", "activity_amount", "coupon_amount",
                      "order_amount")


def sku_order_window(details: DataFrame, sku_wide: DataFrame) -> DataFrame:
    """Order amounts per product and window; names are looked up after aggregating."""
    return with_sku_names(sku_sales(details), sku_wide)


def province_order_window(db: DataFrame, provinces: DataFrame) -> DataFrame:
    orders = select_changes(db, "order_info", "insert").select(
        F.col("data")["province_id"].alias("province_id"), (F.col("ts") * 1000).alias("_ms"),
        amount(F.col("data")["order_amount"]).alias("_amount"))
    sums = tumble(orders, "_ms", [F.count(F.lit(1)).alias("order_count"),
                                  F.sum("_amount").cast(MONEY).alias("order_amount")], ["province_id"])
    out = enrich(sums, provinces, "province_id", {"province_name": "province_name"}, "pk")
    return out.select("stt", "edt", "province_id", "province_name", "order_count", "order_amount")


def trademark_category_refund_window(refunds: DataFrame, sku_wide: DataFrame) -> DataFrame:
    """Distinct refunded orders per brand, category and user, per window.

    Names are functions of the ids (each comes from one dimension row), so
    grouping by them as well as the ids forms the same groups.
    """
    names = ["trademark_id", "trademark_name", "category1_id", "category1_name", "category2_id", "category2_name",
             "category3_id", "category3_name"]
    rows = enrich(refunds.select("sku_id", "user_id", "order_id", "ts"), sku_wide, "sku_id",
                  {c: c for c in names}, "sku_id")
    out = tumble_distinct(rows.withColumn("_ms", F.col("ts") * 1000), "_ms", "order_id", "refund_count",
                          [*names, "user_id"])
    return out.select("stt", "edt", *names, "user_id", "refund_count")
