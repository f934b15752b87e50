"""The window summaries kept up to date while the topics arrive.

Every summary is a sum over devices, users or orders.  A micro-batch stores its rows, then
summarises the devices, users and orders that it touches twice, by the batch jobs' own
functions: from the rows stored before and from those with the batch.  The difference
corrects the windows.  So a late page that ends a bounce, an earlier first visit, a new
order version or a returning user's missing login day all move their counts, re-sent
copies change nothing, and the summaries equal those of the batch jobs for any cut of the
input into batches.

A batch reads the days that it touches.  What reaches beyond them is kept small: each
device's first record of every day, each user's first login and purchase of every day.

The log's stream keeps keywords, traffic, page visitors and logins; the change stream
keeps registrations, carts, orders, payments, sales, provinces and refunds.  All tables
lie under one root by name.  A restarted stream repeats the unfinished batch on the tables
as they stood before it, which gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructType, TimestampType

from tillstream.functions.time import business_date, local_text_to_millis
from tillstream.operators.ordered import first_per_key
from tillstream.operators.records import parse_json
from tillstream.plans import facts, logs, summaries
from tillstream.plans.warehouse import in_parallel
from tillstream.session import stored
from tillstream.streaming.state import StateTable, day_of, days_in, near, touching

COUNT, MONEY = LongType(), DecimalType(38, 2)
# Each summary's keys beside the window, and its measures.
LOG_SUMMARIES = {
    "search_keyword_window": (["keyword"], {"keyword_count": COUNT}),
    "traffic_channel_window": (["vc", "ch", "ar", "is_new"], dict.fromkeys(
        ["uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct"], COUNT)),
    "home_detail_uv_window": ([], dict.fromkeys(["home_uv_ct", "good_detail_uv_ct"], COUNT)),
    "user_login_window": ([], dict.fromkeys(["back_ct", "uu_ct"], COUNT)),
}
CHANGE_SUMMARIES = {
    "user_register_window": ([], {"register_ct": COUNT}),
    "cart_add_uu_window": ([], {"cart_add_uu_ct": COUNT}),
    "order_user_window": ([], dict.fromkeys(["order_unique_user_count", "order_new_user_count"], COUNT)),
    "payment_user_window": ([], dict.fromkeys(
        ["payment_suc_unique_user_count", "payment_suc_new_user_count"], COUNT)),
    # Lines are counted so that a window whose amounts are all zero still shows.
    "sku_order_window": (["sku_id"], dict.fromkeys(
        ["original_amount", "activity_amount", "coupon_amount", "order_amount"], MONEY) | {"line_count": COUNT}),
    "province_order_window": (["province_id"], {"order_count": COUNT, "order_amount": MONEY}),
    "trademark_category_refund_window": (
        ["trademark_id", "trademark_name", "category1_id", "category1_name", "category2_id", "category2_name",
         "category3_id", "category3_name", "user_id"], {"refund_count": COUNT}),
}
SUMMARIES = LOG_SUMMARIES | CHANGE_SUMMARIES
# Parts of a page record that no summary reads.
UNREAD = ["uid", "os", "md", "ba"]
ORDER_TABLES = ["order_info", "order_detail", "order_detail_activity", "order_detail_coupon", "payment_info",
                "order_refund_info"]
DAY = dt.timedelta(days=1)


def _both(before: DataFrame, after: DataFrame, name: str) -> list[DataFrame]:
    """Two tables of the same columns, written at once and read back, so that what follows starts from files."""
    both = stored(before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1))), name)
    return [both.filter(F.col("side") == i).drop("side") for i in (0, 1)]


class SummaryTables:
    """Window summaries under a root folder; the newest row of a window and its keys counts."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str]) -> None:
        self.names, self._tables = [*names], {}
        for name in self.names:
            keys, measures = SUMMARIES[name]
            schema = StructType().add("stt", TimestampType())
            for c in keys:
                schema = schema.add(c, StringType())
            for c, kind in measures.items():
                schema = schema.add(c, kind)
            self._tables[name] = StateTable(spark, f"{root}/{name}", schema.add("day", "date"), ["stt", *keys])

    def revise(self, name: str, before: DataFrame, after: DataFrame, batch: int) -> None:
        """Correct the windows in which two summaries of the same devices, users or orders differ."""
        table, measures = self._tables[name], SUMMARIES[name][1]

        def total(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*table.keys).agg(
                *[F.sum(m).cast(kind).alias(m) for m, kind in measures.items()], F.max("changed").alias("changed"))

        signed = [df.select(*table.keys, *[(F.coalesce(F.col(m), F.lit(0)) * sign).alias(m) for m in measures],
                            F.lit(True).alias("changed")) for df, sign in ((before, -1), (after, 1))]
        differs = F.exists(F.array(*[F.col(m).cast(MONEY) for m in measures]), lambda x: x != 0)
        change = total(signed[0].unionByName(signed[1])).filter(differs).withColumn(
            "day", day_of(F.unix_millis("stt"))).persist()
        days = days_in(change, F.col("day"))
        if days:
            kept = table.read(days, batch).withColumn("changed", F.lit(False))
            revised = total(kept.unionByName(change)).filter("changed")
            table.write(revised.withColumn("day", day_of(F.unix_millis("stt"))), batch)
        change.unpersist()

    def read(self, name: str) -> DataFrame:
        """A summary with window end; windows that lost all their rows are gone."""
        keys, measures = SUMMARIES[name]
        found = self._tables[name].read()
        shown = F.exists(F.array(*[F.col(m).cast(MONEY) for m in measures]), lambda x: x != 0)
        return found.filter(shown).select("stt", (F.col("stt") + F.expr("INTERVAL 10 SECONDS")).alias("edt"),
                                          *keys, *measures)


class LogSummaries:
    """Keeps the log's details and summaries; ``update`` takes the raw records of a micro-batch."""

    def __init__(self, spark: SparkSession, root: str, log: StructType, segment_dict: DataFrame) -> None:
        self._segment_dict = segment_dict
        self.summaries = SummaryTables(spark, root, LOG_SUMMARIES)
        records = self._dated(spark.createDataFrame([], log)).schema
        day_row = StructType().add("day", "date").add(records["ts"])
        position = [records[c] for c in logs.POSITION]
        self.records = StateTable(spark, f"{root}/log_records", records, ["digest"])
        self.devices = StateTable(spark, f"{root}/device_days", StructType(
            [*day_row, *position, records["mid"], records["is_new"]]), ["mid", "day"])
        self.logins = StateTable(spark, f"{root}/login_days", StructType(
            [*day_row, *position, records["uid"]]), ["uid", "day"])
        self.dirty = StateTable(spark, f"{root}/log_dirty_records", StructType(
            [*position, log["kafka_ts"], log["value"]]).add("reason", "string").add("day", "date"), logs.POSITION)

    @staticmethod
    def _dated(log: DataFrame) -> DataFrame:
        """All records of a log with the digest of their text, copies included."""
        parsed = parse_json(log).filter("is_record").withColumn("digest", F.unhex(F.sha2("value", 256)))
        return logs.flatten_records(parsed, ["digest"]).withColumn("day", day_of("ts"))

    def _first_copies(self, rows: DataFrame) -> DataFrame:
        """One row per digest.  Copies are equal but for their arrival, and columns that nobody reads aren't moved."""
        rest = [c for c in self.records.columns if c not in ("digest", *logs.ARRIVAL)]
        picked = rows.groupBy("digest").agg(
            F.min(F.struct(*logs.ARRIVAL)).alias("_first"), *[F.first(c).alias(c) for c in rest])
        return picked.select("digest", *[F.col(f"_first.{c}").alias(c) for c in logs.ARRIVAL], *rest)

    def _kept(self, days: Sequence[dt.date], before: int, touched: DataFrame, where: str = "true") -> DataFrame:
        """The first copy of each stored record near some devices or users."""
        return self._first_copies(near(self.records.rows(days, before), touched).filter(where))

    def update(self, log: DataFrame, batch: int) -> None:
        self.records.write(self._dated(log), batch, gather=False)
        fresh = self.records.rows().filter(F.col("batch") == batch)
        # An entry page is judged by what follows within 15 seconds, maybe past midnight.
        days = days_in(fresh, F.col("day"), day_of(F.col("ts") - 15_000))
        if not days:
            self._quarantine(log, fresh, days, batch)
            return
        devices = fresh.select("mid").distinct().persist()
        users = fresh.filter("uid IS NOT NULL").select("uid").distinct().persist()

        firsts = self._kept(days, batch + 1, devices).select(*self.devices.columns)
        self.devices.write(first_per_key(firsts, ["mid", "day"], logs.EVENT_ORDER), batch)
        known = self.devices.read(None, batch, devices)
        states = [logs.device_first_visit(known),
                  logs.device_first_visit(self.devices.read(None, batch + 1, devices))]
        # A device whose first day turns out to be another one has its flags revised on all its days.
        moved = states[0].unionByName(states[1]).groupBy("mid").agg(
            F.count_distinct("first_visit_date").alias("n")).filter("n > 1").select("mid")
        days = sorted({*days, *days_in(touching(known, moved), F.col("day"))})

        logins = logs.user_login_detail(logs.page_rows(
            self._kept(days, batch + 1, users, "start IS NULL AND uid IS NOT NULL")))
        self.logins.write(logins.withColumn("day", F.col("login_date")), batch)

        pages = _both(*[self._pages(days, batch + i, devices, states[i]) for i in (0, 1)], "touched-pages")
        views = [self._summaries(pages[i], self.logins.read(None, batch + i, users)) for i in (0, 1)]
        in_parallel({name: (lambda n=name: self.summaries.revise(n, views[0][n], views[1][n], batch))
                     for name in LOG_SUMMARIES} | {"dirty": lambda: self._quarantine(log, fresh, days, batch)}, 5)
        devices.unpersist()
        users.unpersist()

    def _pages(self, days: Sequence[dt.date], before: int, devices: DataFrame, state: DataFrame) -> DataFrame:
        """The touched devices' pages of some days, from the batches before one, with their bounces."""
        kept = self._kept(sorted({*days, *[d + DAY for d in days]}), before, devices, "start IS NULL").withColumns(
            {c: F.lit(None).cast("string") for c in UNREAD})
        pages = logs.pages_with_bounces(logs.page_rows(logs.repaired_records(kept, state)))
        return pages.filter(day_of("ts").isin(list(days)))

    def _summaries(self, pages: DataFrame, logins: DataFrame) -> dict[str, DataFrame]:
        logins = logins.withColumn("last_page_id", F.lit(None).cast("string"))
        return {
            "search_keyword_window": summaries.search_keyword_window(logs.keyword_tokens(pages, self._segment_dict)),
            "traffic_channel_window": summaries.traffic_channel_window(pages, logs.unique_visitor_detail(pages)),
            "home_detail_uv_window": summaries.home_detail_uv_window(pages),
            "user_login_window": summaries.user_login_window(logs.user_login_detail(logins)),
        }

    def _quarantine(self, log: DataFrame, fresh: DataFrame, days: Sequence[dt.date], batch: int) -> None:
        """Keep malformed values and re-sent copies apart; a copy is known by its text, whenever it comes."""
        arrival = F.struct(*logs.ARRIVAL)
        firsts = near(self.records.rows(days, batch + 1), fresh.select("digest")).groupBy("digest").agg(
            F.min(arrival).alias("first"), F.min(F.when(F.col("batch") < batch, arrival)).alias("earlier"))
        rest = log.select(*logs.ARRIVAL).join(firsts.select("first.*").drop("kafka_ts"), logs.POSITION, "left_anti")
        # An earlier copy may come later; it takes the place of the one that was kept.
        replaced = firsts.filter("earlier <> first").select("earlier.*")
        # Few rows, so their texts are picked from the log without moving it.
        found = stored(rest.withColumn("replaced", F.lit(False)).unionByName(
            replaced.withColumn("replaced", F.lit(True))), "dirty")
        dirty = logs.with_reason(log.join(found.filter("NOT replaced").select(*logs.POSITION), logs.POSITION, "left_semi"))
        dirty = dirty.unionByName(found.filter("replaced").select(
            *logs.POSITION, F.lit("repeat").alias("reason"), F.lit(None).cast("string").alias("value"), "kafka_ts"))
        self.dirty.write(dirty.withColumn("day", day_of(F.unix_millis("kafka_ts"))), batch)

    def details(self) -> dict[str, DataFrame]:
        """The log's detail tables as they stand: start, page, action, display and error rows."""
        recs = self._first_copies(self.records.rows())
        return logs.split_outputs(logs.repaired_records(recs, logs.device_first_visit(self.devices.read())))


class OrderSummaries:
    """Keeps order lines and the change topic's summaries; ``update`` takes a micro-batch of changes.

    ``lines`` holds placed, cancelled and paid order lines, one newest row per line id.
    ``names`` selects summaries, for a stream that feeds one report only.
    """

    def __init__(self, spark: SparkSession, root: str, changes: StructType, base_dic: DataFrame, sku_wide: DataFrame,
                 provinces: DataFrame, names: Iterable[str] = tuple(CHANGE_SUMMARIES)) -> None:
        self._dic, self._sku_wide, self._provinces, self._names = base_dic, sku_wide, provinces, [*names]
        self._columns = changes.names
        self.summaries = SummaryTables(spark, root, self._names)
        self.changes = StateTable(spark, f"{root}/changes", StructType([*changes.fields]).add("day", "date"),
                                  ["kafka_partition", "kafka_offset"])
        buyer = StructType().add("user_id", "string").add("day", "date")
        self.ordering = StateTable(spark, f"{root}/ordering_days", buyer.add("od_ts", "long"), ["user_id", "day"])
        buyer = StructType().add("user_id", "string").add("day", "date")
        self.paying = StateTable(spark, f"{root}/paying_days", buyer.add("pay_day", "date").add("pay_time", "string"),
                                 ["user_id", "day", "pay_day"])
        empty = self._lines(spark.createDataFrame([], changes))
        self.lines = {name: StateTable(spark, f"{root}/{name}", df.schema, ["id"]) for name, df in empty.items()}

    def _lines(self, changes: DataFrame) -> dict[str, DataFrame]:
        changelog = facts.order_changelog(changes, self._dic)
        found = {"order_detail": facts.order_detail(changelog),
                 "order_cancel_detail": facts.order_cancel_detail(changelog),
                 "payment_success_detail": facts.payment_success_detail(changes, changelog, self._dic)}
        return {name: df.withColumn("day", day_of(F.col("od_ts") * 1000)) for name, df in found.items()}

    def update(self, changes: DataFrame, batch: int) -> None:
        self.changes.write(changes.withColumn("day", day_of(F.col("ts") * 1000)), batch, gather=False)
        fresh = self.changes.rows().filter(F.col("batch") == batch)
        # Order rows belong together when at most 905 seconds lie between them.
        band = facts.ORDER_BAND_S
        days = days_in(fresh, *[day_of((F.col("ts") + s) * 1000) for s in (-band, band)])
        if not days:
            return
        around = sorted({d + k * DAY for d in days for k in (-1, 0, 1)})
        info = self.changes.rows(around, batch + 1).filter("table = 'order_info'").select(
            F.col("data")["id"].alias("order"), F.col("data")["user_id"].alias("user_id"))
        touched = fresh.filter(F.col("table").isin(ORDER_TABLES)).select(_order().alias("order")).distinct()
        # All orders of the touched orders' users, since a user counts once a day.
        users = touching(info, touched).filter("user_id IS NOT NULL").select("user_id").distinct().persist()
        orders = touching(info, users).select("order").union(touched).distinct().persist()

        sides = []
        for before in (batch, batch + 1):
            rows = self.changes.rows(around, before).filter(F.col("table").isin(ORDER_TABLES)).withColumn("order", _order())
            sides.append(near(rows, orders).select(*self._columns))
        sides = _both(*sides, "touched-orders")
        lines = [{name: df.filter(F.col("day").isin(days)) for name, df in self._lines(side).items()} for side in sides]
        wanted = {"order_user_window", "payment_user_window"} & {*self._names}
        writes = {name: (lambda n=name: self.lines[n].write(lines[1][n], batch)) for name in self.lines} if wanted else {}
        in_parallel(writes, 3)
        if wanted:
            placed, paid = (touching(self.lines[n].rows(days, batch + 1).filter(F.col("batch") == batch), users)
                            for n in ("order_detail", "payment_success_detail"))
            self._revise_days(self.ordering, placed.groupBy("user_id", "day").agg(F.min("od_ts").alias("od_ts")),
                              "od_ts", days, users, batch)
            ms = local_text_to_millis("pay_time")
            first_paid = paid.filter(ms.isNotNull()).groupBy("user_id", "day", business_date(ms).alias("pay_day")).agg(
                F.min_by("pay_time", ms).alias("pay_time"))
            self._revise_days(self.paying, first_paid, "pay_time", days, users, batch)

        views = [self._summaries(days, batch + i, fresh, users, sides[i], lines[i]["order_detail"]) for i in (0, 1)]
        in_parallel({name: (lambda n=name: self.summaries.revise(n, views[0][n](), views[1][n](), batch))
                     for name in self._names}, 4)
        users.unpersist()
        orders.unpersist()

    def _revise_days(self, table: StateTable, found: DataFrame, event: str, days: Sequence[dt.date], users: DataFrame,
                     batch: int) -> None:
        """Store users' first events of some days; a day without an event any more keeps none."""
        none = F.lit(None).cast(table.rows().schema[event].dataType)
        gone = touching(table.read(days, batch, users), users).withColumn(event, none)
        table.write(found.unionByName(gone).groupBy(*table.keys).agg(F.max(event).alias(event)), batch)

    def _summaries(self, days: Sequence[dt.date], before: int, fresh: DataFrame, users: DataFrame, orders: DataFrame,
                   placed: DataFrame) -> dict[str, Callable[[], DataFrame]]:
        """The touched users' and orders' part of every summary, from the batches before one."""
        def of_users(table: str, column: str) -> DataFrame:
            def keyed(df: DataFrame) -> DataFrame:
                return df.filter(F.col("table") == table).withColumn("user", F.col("data")[column])
            return near(keyed(self.changes.rows(days, before)), keyed(fresh).select("user")).select(*self._columns)

        return {
            "user_register_window": lambda: summaries.user_register_window(
                facts.user_register_detail(of_users("user_info", "id"))),
            "cart_add_uu_window": lambda: summaries.cart_add_uu_window(
                facts.cart_add_detail(of_users("cart_info", "user_id"), self._dic)),
            "order_user_window": lambda: summaries.order_user_window(
                self.ordering.read(None, before, users).filter("od_ts IS NOT NULL")),
            "payment_user_window": lambda: summaries.payment_user_window(
                self.paying.read(None, before, users).filter("pay_time IS NOT NULL")),
            "sku_order_window": lambda: summaries.sku_sales(placed),
            "province_order_window": lambda: summaries.province_order_window(orders, self._provinces),
            "trademark_category_refund_window": lambda: summaries.trademark_category_refund_window(
                facts.order_refund_detail(orders, self._dic), self._sku_wide),
        }

    def sku_order_window(self) -> DataFrame:
        """Product sales with the products' names."""
        return summaries.with_sku_names(self.summaries.read("sku_order_window"), self._sku_wide)


def _order() -> Column:
    """The order that a change of an order table belongs to."""
    return F.when(F.col("table") == "order_info", F.col("data")["id"]).otherwise(F.col("data")["order_id"])


def start(stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = False,
          interval: str = "5 seconds") -> StreamingQuery:
    """Feed a topic stream to its summaries' ``update``, resuming from ``checkpoint``.

    ``interval`` is how long rows are held for later versions before they are counted.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def headline_figures(*tables: SummaryTables) -> DataFrame:
    """Every measure's total per summary and window: ``summary``, ``stt``, ``measure``, ``total``."""
    out = None
    for table in tables:
        for name in table.names:
            measures = [m for m in SUMMARIES[name][1] if m != "line_count"]
            pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias("total")) for m in measures])
            rows = table.read(name).select(F.lit(name).alias("summary"), "stt", F.inline(pairs))
            out = rows if out is None else out.unionByName(rows)
    return out.groupBy("summary", "stt", "measure").agg(F.sum("total").cast(MONEY).alias("total"))
