"""Daily and whole-period reports over the warehouse's details.

Reports that combine several details union them with indicator columns and
aggregate once, instead of joining per-source aggregates.  Distinct counts
are exact (partial aggregation on the distinct key) except where a report
asks for an estimate with a bounded error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.time import business_date, business_date_of_seconds, local_text_to_date
from tillstream.functions.values import amount, to_decimal, to_long
from tillstream.operators.changes import change_digest, moves_to, select_changes
from tillstream.operators.lookups import enrich, interval_join
from tillstream.operators.ordered import visits

MONEY = "decimal(38,2)"


def _flag(cond: Column) -> Column:
    return cond.cast("bigint")


def daily_traffic_by_channel(pages: DataFrame, bounces: DataFrame) -> DataFrame:
    p = pages.select(business_date("ts").alias("visit_date"), "ch", "mid", "is_new", "last_page_id",
                     "during_time", F.lit(True).alias("_page"))
    b = bounces.select(business_date("ts").alias("visit_date"), "ch", F.lit(False).alias("_page"))
    rows = p.unionByName(b, allowMissingColumns=True)
    page = F.col("_page")
    return rows.groupBy("visit_date", "ch").agg(
        F.count_distinct(F.when(page, F.col("mid"))).alias("visitors"),
        F.count_distinct(F.when(page & (F.col("is_new") == "1"), F.col("mid"))).alias("new_visitors"),
        F.sum(_flag(page & F.col("last_page_id").isNull())).alias("sessions"),
        F.sum(_flag(page)).alias("page_views"),
        F.sum(F.when(page, F.coalesce("during_time", F.lit(0))).otherwise(0)).cast("bigint").alias("dur_sum"),
        F.sum(_flag(~page)).alias("bounces"))


def conversion_funnel_daily(pages: DataFrame, carts: DataFrame, details: DataFrame,
                            payments: DataFrame) -> DataFrame:
    parts = [
        pages.select(business_date("ts").alias("day"), F.lit("visit").alias("kind"), F.col("mid").alias("who")),
        pages.filter(F.col("page_id") == "good_detail").select(
            business_date("ts").alias("day"), F.lit("detail").alias("kind"), F.col("mid").alias("who")),
        carts.select(business_date_of_seconds("ts").alias("day"), F.lit("cart").alias("kind"),
                     F.col("user_id").alias("who")),
        details.select(business_date_of_seconds("od_ts").alias("day"), F.lit("order").alias("kind"),
                       F.col("user_id").alias("who")),
        payments.select(local_text_to_date("pay_time").alias("day"), F.lit("pay").alias("kind"),
                        F.col("user_id").alias("who")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.filter(F.col("who").isNotNull() & F.col("day").isNotNull()).distinct()
    kind = F.col("kind")
    return rows.groupBy("day").agg(*[F.sum(_flag(kind == k)).alias(n) for k, n in (
        ("visit", "visitors"), ("detail", "detail_viewers"), ("cart", "cart_users"),
        ("order", "order_users"), ("pay", "pay_users"))])


def province_gmv_daily(db: DataFrame, provinces: DataFrame) -> DataFrame:
    orders = select_changes(db, "order_info", "insert").select(
        business_date_of_seconds("ts").alias("day"), F.col("data")["province_id"].alias("province_id"),
        F.col("data")["user_id"].alias("user_id"), F.col("data")["order_amount"].alias("_amount"))
    agg = orders.groupBy("day", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum(amount("_amount")).cast(MONEY).alias("order_amount"),
        F.sum(_flag(F.col("_amount").isNull())).alias("missing_amount"))
    out = enrich(agg, provinces, "province_id", {"province_name": "province_name"}, "pk")
    return out.select("day", "province_id", "province_name", "orders", "buyers", "order_amount", "missing_amount")


def sku_sales_daily(details: DataFrame, sku_wide: DataFrame) -> DataFrame:
    agg = details.groupBy(business_date_of_seconds("od_ts").alias("day"), "sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(to_long("sku_num")), F.lit(0)).cast("bigint").alias("units"),
        F.sum(amount("split_total_amount")).cast(MONEY).alias("order_amount"),
        F.count_distinct("user_id").alias("buyers"))
    out = enrich(agg, sku_wide, "sku_id", {"sku_name": "sku_name"}, "sku_id")
    return out.select("day", "sku_id", "sku_name", "lines", "units", "order_amount", "buyers")


def trademark_refund_rate(details: DataFrame, refunds: DataFrame, sku_wide: DataFrame) -> DataFrame:
    ordered = details.select("sku_id", to_long("sku_num").alias("_ordered"), F.lit(None).cast("bigint").alias("_refunded"))
    refunded = refunds.select("sku_id", F.lit(None).cast("bigint").alias("_ordered"), to_long("refund_num").alias("_refunded"))
    rows = enrich(ordered.unionByName(refunded), sku_wide, "sku_id",
                  {"trademark_id": "trademark_id", "trademark_name": "trademark_name"}, "sku_id")
    agg = rows.groupBy("trademark_id", "trademark_name").agg(
        F.coalesce(F.sum("_ordered"), F.lit(0)).cast("bigint").alias("ordered_units"),
        F.coalesce(F.sum("_refunded"), F.lit(0)).cast("bigint").alias("refunded_units"))
    rate = F.try_divide(F.col("refunded_units").cast("double"), F.col("ordered_units"))
    return agg.select("trademark_id", "trademark_name", "ordered_units", "refunded_units", rate.alias("refund_rate"))


def coupon_funnel(got: DataFrame, on_order: DataFrame, paid: DataFrame) -> DataFrame:
    rows = (got.select("coupon_id", F.lit("get").alias("kind"), F.lit(None).cast("string").alias("id"))
            .unionByName(on_order.select("coupon_id", F.lit("order").alias("kind"), F.lit(None).cast("string").alias("id")))
            .unionByName(paid.select("coupon_id", F.lit("pay").alias("kind"), "id")))
    kind = F.col("kind")
    return rows.groupBy("coupon_id").agg(
        F.sum(_flag(kind == "get")).alias("received"), F.sum(_flag(kind == "order")).alias("on_order"),
        F.count_distinct(F.when(kind == "pay", F.col("id"))).alias("paid"))


def register_retention(registrations: DataFrame, pages: DataFrame) -> DataFrame:
    users = registrations.select("user_id", local_text_to_date("create_time").alias("register_date"))
    active = pages.filter(F.col("uid").isNotNull()).select(
        F.col("uid"), business_date("ts").alias("day")).distinct()

    def retained(days: int) -> DataFrame:
        cond = (users["user_id"] == active["uid"]) & (active["day"] == F.date_add(users["register_date"], days))
        return users.join(active, cond, "left_semi")

    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    rows = (users.select("register_date", one.alias("registered"), z.alias("active_day1"), z.alias("active_day7"))
            .unionByName(retained(1).select("register_date", z.alias("registered"), one.alias("active_day1"),
                                            z.alias("active_day7")))
            .unionByName(retained(7).select("register_date", z.alias("registered"), z.alias("active_day1"),
                                            one.alias("active_day7"))))
    return rows.groupBy("register_date").agg(*[F.sum(c).cast("bigint").alias(c)
                                               for c in ("registered", "active_day1", "active_day7")])


def page_transition_counts(pages: DataFrame) -> DataFrame:
    return pages.groupBy(business_date("ts").alias("day"), "last_page_id", "page_id").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("mid").alias("devices"))


def page_dwell_daily(pages: DataFrame) -> DataFrame:
    return pages.groupBy(business_date("ts").alias("day"), "page_id").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("mid").alias("devices"),
        F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("dur_sum"),
        F.avg("during_time").cast("double").alias("avg_during_time"))


def top_search_keywords_daily(tokens: DataFrame, k: int = 10, salts: int = 16) -> DataFrame:
    """The ``k`` most frequent words per business day (ties: word order).

    Two-stage top-k: words are ranked inside (day, hash bucket) groups and
    only each bucket's top ``k`` reaches the per-day ranking, so no task
    sorts a whole day's vocabulary.  Exact, because the order is total.
    """
    counts = tokens.groupBy(business_date("ts").alias("day"), F.col("word").alias("keyword")).agg(
        F.count(F.lit(1)).alias("keyword_count"))
    order = [F.col("keyword_count").desc(), F.col("keyword").asc()]
    bucket = F.pmod(F.xxhash64("keyword"), F.lit(salts))
    w1 = Window.partitionBy("day", "_b").orderBy(*order)
    local = counts.withColumn("_b", bucket).withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy("day").orderBy(*order)
    ranked = local.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "keyword", "keyword_count")


ORDER_MILESTONES = (("1002", "paid_ts"), ("1003", "cancelled_ts"), ("1004", "finished_ts"),
                    ("1005", "refunding_ts"), ("1006", "refunded_ts"))


def order_lifecycle(db: DataFrame) -> DataFrame:
    """One row per order insert with the time of each status milestone."""
    changes = select_changes(db, "order_info")
    status = changes.groupBy(F.col("data")["id"].alias("_id")).agg(
        *[F.min(F.when(moves_to("order_status", code), F.col("ts"))).alias(name) for code, name in ORDER_MILESTONES],
        F.max_by(F.col("data")["order_status"], F.struct("kafka_partition", "kafka_offset")).alias("final_status"))
    inserts = changes.filter(F.col("type") == "insert").select(
        F.col("data")["id"].alias("order_id"), F.col("data")["user_id"].alias("user_id"),
        F.col("data")["province_id"].alias("province_id"),
        to_decimal(F.col("data")["order_amount"]).alias("order_amount"), F.col("ts").alias("created_ts"))
    out = inserts.join(status, inserts["order_id"] == status["_id"], "left")
    return out.select("order_id", "user_id", "province_id", "order_amount", "created_ts",
                      *[n for _, n in ORDER_MILESTONES], "final_status")


def lifecycle_state(db: DataFrame) -> DataFrame:
    """Mergeable per-order state: insert fields, first milestone times and the
    status steps, by which a change sent again later is recognised."""
    changes = select_changes(db, "order_info")
    ins = F.col("type") == "insert"
    return changes.groupBy(F.col("data")["id"].alias("order_id")).agg(
        F.max_by(F.struct(F.col("data")["user_id"].alias("user_id"), F.col("data")["province_id"].alias("province_id"),
                          to_decimal(F.col("data")["order_amount"]).alias("order_amount"),
                          F.col("ts").alias("created_ts")),
                 F.when(ins, F.struct("kafka_partition", "kafka_offset"))).alias("insert"),
        *[F.min(F.when(moves_to("order_status", code), F.col("ts"))).alias(name) for code, name in ORDER_MILESTONES],
        F.collect_set(F.struct("kafka_partition", "kafka_offset", F.col("data")["order_status"].alias("status"),
                               change_digest().alias("change"))).alias("steps"))


def merge_lifecycle(stored: DataFrame, db: DataFrame) -> DataFrame:
    """Merge new status changes into stored lifecycle state (idempotent)."""
    both = stored.unionByName(lifecycle_state(db))
    return both.groupBy("order_id").agg(
        F.max_by("insert", F.when(F.col("insert").isNotNull(), F.lit(1))).alias("insert"),
        *[F.min(n).alias(n) for _, n in ORDER_MILESTONES], F.array_distinct(F.flatten(F.collect_list("steps"))).alias("steps"))


def lifecycle_view(state: DataFrame) -> DataFrame:
    # A copy is a step whose change also stands at an earlier offset.
    first = F.filter("steps", lambda s: ~F.exists("steps", lambda o: (o["change"] == s["change"]) & (
        o["kafka_offset"] < s["kafka_offset"])))
    return state.filter(F.col("insert").isNotNull()).select(
        "order_id", "insert.user_id", "insert.province_id", "insert.order_amount", "insert.created_ts",
        *[n for _, n in ORDER_MILESTONES], F.array_max(first)["status"].alias("final_status"))


def payment_latency_daily(lifecycle: DataFrame) -> DataFrame:
    wait = F.col("paid_ts") - F.col("created_ts")
    return lifecycle.groupBy(business_date_of_seconds("created_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("paid_ts").alias("paid_orders"),
        F.avg(wait).cast("double").alias("avg_seconds_to_pay"), F.max(wait).alias("max_seconds_to_pay"))


def cancel_rate_daily(lifecycle: DataFrame) -> DataFrame:
    agg = lifecycle.groupBy(business_date_of_seconds("created_ts").alias("day"), "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("cancelled_ts").alias("cancelled"))
    return agg.withColumn("cancel_rate", F.try_divide(F.col("cancelled").cast("double"), F.col("orders")))


def cart_to_order_conversion(carts: DataFrame, details: DataFrame, within_s: int = 86_400) -> DataFrame:
    c = carts.select("user_id", "sku_id", "ts")
    d = details.select(F.col("user_id").alias("_u"), F.col("sku_id").alias("_s"), "od_ts")
    converted = interval_join(c, d, [("user_id", "_u"), ("sku_id", "_s")], "ts", "od_ts", 0, within_s, "left_semi")
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    rows = (c.select(business_date_of_seconds("ts").alias("day"), one.alias("cart_adds"), z.alias("converted"))
            .unionByName(converted.select(business_date_of_seconds("ts").alias("day"), z.alias("cart_adds"),
                                          one.alias("converted"))))
    agg = rows.groupBy("day").agg(F.sum("cart_adds").cast("bigint").alias("cart_adds"),
                                  F.sum("converted").cast("bigint").alias("converted"))
    return agg.withColumn("rate", F.try_divide(F.col("converted").cast("double"), F.col("cart_adds")))


def daily_active_devices_approx(pages: DataFrame, log2_buckets: int = 16) -> DataFrame:
    """Distinct devices per day and channel by HyperLogLog sketches.

    The standard error is about 1 / sqrt(buckets), 0.4% as set.  Devices are
    hashed first, since a sketch passes over empty text.
    """
    device = F.when(F.col("mid").isNotNull(), F.xxhash64("mid"))
    return pages.groupBy(business_date("ts").alias("day"), "ch").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(device, log2_buckets)).cast("double").alias("devices"))


def order_amount_reconciliation(db: DataFrame) -> DataFrame:
    orders = select_changes(db, "order_info", "insert").select(
        F.col("data")["id"].alias("order_id"), to_decimal(F.col("data")["order_amount"]).alias("order_amount"),
        amount(F.col("data")["feight_fee"]).alias("_fee"))
    lines = select_changes(db, "order_detail", "insert").groupBy(F.col("data")["order_id"].alias("_oid")).agg(
        F.sum(amount(F.col("data")["split_total_amount"])).alias("_lines_sum"), F.count(F.lit(1)).alias("detail_lines"))
    j = orders.join(lines, orders["order_id"] == lines["_oid"], "left")
    expected = (F.coalesce("_lines_sum", F.lit(0)) + F.col("_fee")).cast(MONEY)
    out = j.select("order_id", "order_amount", expected.alias("expected_amount"),
                   F.coalesce("detail_lines", F.lit(0)).cast("bigint").alias("detail_lines"))
    return out.filter(F.col("order_amount").isNull() | (F.col("order_amount") != F.col("expected_amount")))


def refund_reconciliation(db: DataFrame) -> DataFrame:
    requests = select_changes(db, "order_refund_info", "insert").select(
        F.col("data")["id"].alias("refund_id"), F.col("data")["order_id"].alias("order_id"),
        F.col("data")["sku_id"].alias("sku_id"), to_decimal(F.col("data")["refund_amount"]).alias("requested_amount"))
    pays = (select_changes(db, "refund_payment", "update", where=moves_to("refund_status", "0702"))
            .groupBy(F.col("data")["order_id"].alias("_o"), F.col("data")["sku_id"].alias("_s"))
            .agg(F.sum(to_decimal(F.col("data")["total_amount"])).cast(MONEY).alias("paid_amount"),
                 F.min("ts").alias("paid_ts"), F.count(F.lit(1)).alias("_n")))
    j = requests.join(pays, (requests["order_id"] == pays["_o"]) & (requests["sku_id"] == pays["_s"]), "left")
    return j.select("refund_id", "order_id", "sku_id", "requested_amount", "paid_amount", "paid_ts",
                    F.when(F.col("_n").isNotNull(), "paid").otherwise("open").alias("status"))


def user_activity_daily(pages: DataFrame, carts: DataFrame, details: DataFrame, payments: DataFrame) -> DataFrame:
    parts = [
        pages.select(F.col("uid").alias("user_id"), business_date("ts").alias("day"), F.lit("pv").alias("kind")),
        carts.select("user_id", business_date_of_seconds("ts").alias("day"), F.lit("cart").alias("kind")),
        details.select("user_id", business_date_of_seconds("od_ts").alias("day"), F.lit("order").alias("kind")),
        payments.select("user_id", local_text_to_date("pay_time").alias("day"), F.lit("pay").alias("kind")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.filter(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    kind = F.col("kind")
    return rows.groupBy("user_id", "day").agg(*[F.sum(_flag(kind == k)).alias(n) for k, n in (
        ("pv", "page_views"), ("cart", "cart_adds"), ("order", "order_lines"), ("pay", "paid_lines"))])


def refund_reason_daily(refunds: DataFrame) -> DataFrame:
    agg = refunds.groupBy(business_date_of_seconds("ts").alias("day"), "refund_reason_type_code",
                          "refund_reason_type_name").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum(amount("refund_amount")).cast(MONEY).alias("refund_amount"))
    return agg.select("day", "refund_reason_type_code", "refund_reason_type_name", "refunds", "refund_amount")


def payment_type_daily(payments: DataFrame) -> DataFrame:
    dated = payments.withColumn("day", local_text_to_date("pay_time")).filter(F.col("day").isNotNull())
    return dated.groupBy("day", "payment_type").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum(amount("split_total_amount")).cast(MONEY).alias("amount"))


def order_detail_enriched(details: DataFrame, sku_wide: DataFrame, provinces: DataFrame) -> DataFrame:
    base = details.select("id", "order_id", "user_id", "sku_id", "province_id", "od_ts",
                          to_decimal("split_total_amount").alias("split_total_amount"))
    names = ["spu_name", "trademark_name", "category1_name", "category2_name", "category3_name"]
    out = enrich(base, sku_wide, "sku_id", {c: c for c in names}, "sku_id")
    out = enrich(out, provinces, "province_id", {"province_name": "province_name"}, "pk")
    return out



def display_click_through_daily(displays: DataFrame, actions: DataFrame, within_ms: int = 60_000) -> DataFrame:
    """Product exposures per day, display type and position, and the share
    followed by an action on the same product by the same device within
    ``within_ms`` (each exposure counts at most once)."""
    d = displays.filter(F.col("item_type") == "sku_id").select("mid", "item", "display_type", "pos_id", "ts")
    a = actions.filter(F.col("item_type") == "sku_id").select(
        F.col("mid").alias("_m"), F.col("item").alias("_i"), F.coalesce("action_ts", "ts").alias("_t"))
    clicked = interval_join(d, a, [("mid", "_m"), ("item", "_i")], "ts", "_t", 0, within_ms, "left_semi")
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    keys = [business_date("ts").alias("day"), "display_type", "pos_id"]
    rows = (d.select(*keys, one.alias("exposures"), z.alias("clicked"))
            .unionByName(clicked.select(*keys, z.alias("exposures"), one.alias("clicked"))))
    agg = rows.groupBy("day", "display_type", "pos_id").agg(
        F.sum("exposures").cast("bigint").alias("exposures"), F.sum("clicked").cast("bigint").alias("clicked"))
    return agg.withColumn("click_rate", F.try_divide(F.col("clicked").cast("double"), F.col("exposures")))


def page_exit_rate_daily(pages: DataFrame) -> DataFrame:
    """Per business day and page: views, exits (views that end a visit) and exit rate.

    The last page of each visit is a per-visit ``max_by``, so a visit of any
    length is reduced by partial aggregation; views before a device's first
    entry page belong to no visit and never count as exits.
    """
    cols = ["mid", "ts", "kafka_partition", "kafka_offset", "last_page_id", "page_id"]
    tagged = visits(pages.select(*cols)).filter(F.col("_visit").isNotNull())
    last = tagged.groupBy("mid", "_visit").agg(
        F.max_by(F.struct("ts", "page_id"), F.struct("ts", "kafka_partition", "kafka_offset")).alias("_last"))
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    rows = (pages.select(business_date("ts").alias("day"), "page_id", one.alias("page_views"), z.alias("exits"))
            .unionByName(last.select(business_date(F.col("_last.ts")).alias("day"),
                                     F.col("_last.page_id").alias("page_id"), z.alias("page_views"),
                                     one.alias("exits"))))
    agg = rows.groupBy("day", "page_id").agg(F.sum("page_views").cast("bigint").alias("page_views"),
                                             F.sum("exits").cast("bigint").alias("exits"))
    return agg.withColumn("exit_rate", F.try_divide(F.col("exits").cast("double"), F.col("page_views")))


def refund_latency_daily(db: DataFrame) -> DataFrame:
    """Per business day of the refund request: requests, requests paid back and
    seconds from request to the first successful refund payment of its line."""
    requests = select_changes(db, "order_refund_info", "insert").select(
        F.col("data")["order_id"].alias("order_id"), F.col("data")["sku_id"].alias("sku_id"),
        F.col("ts").alias("requested_ts"))
    pays = (select_changes(db, "refund_payment", "update", where=moves_to("refund_status", "0702"))
            .groupBy(F.col("data")["order_id"].alias("_o"), F.col("data")["sku_id"].alias("_s"))
            .agg(F.min("ts").alias("paid_ts")))
    j = requests.join(pays, (requests["order_id"] == pays["_o"]) & (requests["sku_id"] == pays["_s"]), "left")
    wait = F.col("paid_ts") - F.col("requested_ts")
    return j.groupBy(business_date_of_seconds("requested_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("paid_ts").alias("paid"),
        F.avg(wait).cast("double").alias("avg_seconds_to_refund"), F.max(wait).alias("max_seconds_to_refund"))
