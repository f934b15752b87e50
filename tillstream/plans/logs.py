"""Behaviour-log jobs: validation, the new-visitor repair and the split into
start, page, action, display and error details, plus the traffic details
built on page rows (daily visitors, bounces, visits, logins, late records).

Plan shape: each value is parsed once with the declared schema; copies are
collapsed by a partial aggregate on a digest of the text, which carries only the
fields a job reads; the per-device first-visit state is a second partial
aggregate that is joined back by ``mid``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.time import business_date
from tillstream.operators.lookups import interval_join
from tillstream.operators.ordered import (
    detect_bounces, first_per_key, first_visit_state, flag_bounces, flag_returning, repair_new_flag,
    running_max_before, visits,
)
from tillstream.operators.records import flatten, keep_first_copy, parse_json
from tillstream.functions.text import tokenize
from tillstream.session import stored

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
POSITION = ["kafka_partition", "kafka_offset"]
EVENT_ORDER = ["ts", "kafka_partition", "kafka_offset"]
COMMON = ["mid", "uid", "ar", "ch", "vc", "os", "md", "ba", "is_new"]
PAGE = ["page_id", "last_page_id", "item", "item_type", "during_time"]
START = ["entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]
PAGE_LOG_COLUMNS = POSITION + COMMON + PAGE + ["ts"]


def records(app_log: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Kept records: values that are JSON objects, first copy only, flattened.

    Columns: position, ``kafka_ts``, the ``common`` fields, ``ts`` and the
    ``page``, ``start``, ``err``, ``actions`` and ``displays`` parts, and ``more``
    that follow from ``value``.
    """
    parsed = parse_json(app_log.select("value", *ARRIVAL)).filter("is_record")
    return keep_first_copy(parsed, "value", ARRIVAL, _record_fields() | (more or {}))


def _record_fields() -> dict[str, Column]:
    return ({c: F.col(f"r.common.{c}") for c in COMMON} | {"ts": F.col("r.ts")}
            | {part: F.col(f"r.{part}") for part in ("page", "start", "err", "actions", "displays")})


def flatten_records(parsed: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Top-level columns of parsed records (``r`` struct plus topic position), and ``more``."""
    return parsed.select(*ARRIVAL, *[c.alias(n) for n, c in _record_fields().items()], *more)


def device_first_visit(recs: DataFrame) -> DataFrame:
    """Per device: first record's ts, first-visit date and record count."""
    return first_visit_state(recs, "mid", "ts", POSITION, "is_new")


def repaired_records(recs: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Kept records with the new-visitor flag repaired over each device's records
    (``state``: the devices' first visits, where ``recs`` are not all of them)."""
    return repair_new_flag(recs, "mid", "ts", POSITION, "is_new", state)


def page_rows(repaired: DataFrame) -> DataFrame:
    """Page records flattened, with ``kafka_ts`` kept for arrival-order jobs."""
    pages = repaired.filter(F.col("start").isNull())
    return pages.select(*POSITION, *COMMON, *[F.col(f"page.{c}").alias(c) for c in PAGE], "ts", "kafka_ts")


def page_log(repaired: DataFrame) -> DataFrame:
    return page_rows(repaired).select(*PAGE_LOG_COLUMNS)


def start_log(repaired: DataFrame) -> DataFrame:
    starts = repaired.filter(F.col("start").isNotNull())
    return starts.select(*POSITION, *COMMON, *[F.col(f"start.{c}").alias(c) for c in START], "ts")


def error_log(repaired: DataFrame) -> DataFrame:
    errs = repaired.filter(F.col("err").isNotNull())
    return errs.select(*POSITION, "mid", "uid", "ch",
                       F.when(F.col("start").isNull(), F.col("page.page_id")).alias("page_id"),
                       F.col("start").isNotNull().alias("is_start"),
                       F.col("err.error_code").alias("error_code"), F.col("err.msg").alias("msg"), "ts")


def _elements(repaired: DataFrame, array: str) -> DataFrame:
    pages = repaired.filter(F.col("start").isNull())
    carry = [*POSITION, "mid", "uid", "is_new", F.col("page.page_id").alias("page_id"),
             F.col("page.last_page_id").alias("last_page_id"), F.col("page.item").alias("page_item"), "ts"]
    return flatten(pages, array, carry)


def action_log(repaired: DataFrame) -> DataFrame:
    a = _elements(repaired, "actions")
    return a.select(*POSITION, "element", "mid", "uid", "is_new", "page_id", "last_page_id", "page_item",
                    F.col("e.action_id").alias("action_id"), F.col("e.item").alias("item"),
                    F.col("e.item_type").alias("item_type"), F.col("e.ts").alias("action_ts"), "ts")


def display_log(repaired: DataFrame) -> DataFrame:
    d = _elements(repaired, "displays")
    return d.select(*POSITION, "element", "mid", "uid", "is_new", "page_id", "last_page_id", "page_item",
                    F.col("e.display_type").alias("display_type"), F.col("e.item").alias("item"),
                    F.col("e.item_type").alias("item_type"), F.col("e.order").alias("display_order"),
                    F.col("e.pos_id").alias("pos_id"), "ts")


def split_outputs(repaired: DataFrame) -> dict[str, DataFrame]:
    """The five detail outputs of the log split."""
    return {"start": start_log(repaired), "page": page_log(repaired), "action": action_log(repaired),
            "display": display_log(repaired), "error": error_log(repaired)}


def log_split(repaired: DataFrame) -> DataFrame:
    """All split rows in one frame: which output, position and array element.

    Each record lists its own output rows, so all outputs come from one pass.
    """
    def rows(name: str, array: str | None = None) -> Column:
        def row(i: Column) -> Column:
            return F.struct(F.lit(name).alias("output"), i.cast("int").alias("element"))
        if array is None:
            return F.array(row(F.lit(None)))
        return F.coalesce(F.transform(array, lambda _, i: row(i)), F.array().cast(
            "array<struct<output:string,element:int>>"))

    main = F.when(F.col("start").isNotNull(), rows("start")).otherwise(
        F.concat(rows("page"), rows("action", "actions"), rows("display", "displays")))
    every = F.when(F.col("err").isNotNull(), F.concat(main, rows("error"))).otherwise(main)
    out = repaired.select(*POSITION, "mid", "is_new", "ts", F.inline(every))
    return out.select("output", *POSITION, "element", "mid", "is_new", "ts")


def log_dirty_records(app_log: DataFrame, recs: DataFrame) -> DataFrame:
    """Raw rows that are not kept records: ``malformed`` or a later ``repeat``.

    Rows are matched to kept records by topic position (unique per row), so
    the anti-join is evenly spread; only the diverted rows are re-parsed.
    """
    return with_reason(app_log.join(recs.select(*POSITION), POSITION, "left_anti"))


def with_reason(dirty: DataFrame) -> DataFrame:
    """Raw rows that are not kept, with the reason why."""
    checked = parse_json(dirty.select(*POSITION, "kafka_ts", "value"))
    return checked.select(*POSITION, F.when(F.col("is_record"), "repeat").otherwise("malformed").alias("reason"),
                          "value", "kafka_ts")


def unique_visitor_detail(pages: DataFrame) -> DataFrame:
    """Each device's first entry page of each business day."""
    entries = pages.filter(F.col("last_page_id").isNull()).withColumn("visit_date", business_date("ts"))
    first = first_per_key(entries.select(*PAGE_LOG_COLUMNS, "visit_date"), ["mid", "visit_date"], EVENT_ORDER)
    return first.select("mid", "visit_date", *[c for c in PAGE_LOG_COLUMNS if c != "mid"])


def repaired_visitors(recs: DataFrame, state: DataFrame) -> DataFrame:
    """``unique_visitor_detail`` of unrepaired records; only its few rows are repaired."""
    visitors = unique_visitor_detail(page_rows(recs))
    return repaired_records(visitors, state).select(*visitors.columns)


def user_jump_detail(pages: DataFrame, within_ms: int = 15_000) -> DataFrame:
    """Entry pages that bounce: the device's next page is an entry, absent or
    ``within_ms`` or more later."""
    return detect_bounces(pages.select(*PAGE_LOG_COLUMNS), "mid", "ts", POSITION, within_ms=within_ms)


def pages_with_bounces(pages: DataFrame, within_ms: int = 15_000) -> DataFrame:
    """All page rows with ``is_bounce`` true on the rows of ``user_jump_detail``."""
    return flag_bounces(pages.select(*PAGE_LOG_COLUMNS), "mid", "ts", POSITION, within_ms=within_ms)


def visit_summary(pages: DataFrame, within_ms: int = 15_000) -> DataFrame:
    """One row per visit: an entry page and the pages after it until the next entry."""
    tagged = visits(pages.select(*PAGE_LOG_COLUMNS), "mid", "ts", POSITION, carry=["page_id"])
    tagged = tagged.filter(F.col("_visit").isNotNull())
    not_entry = F.col("last_page_id").isNotNull()
    agg = tagged.groupBy("mid", "_visit").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce("during_time", F.lit(0))).alias("dur_sum"),
        F.max("ts").alias("end_ts"),
        F.min(F.when(not_entry, F.struct(*EVENT_ORDER))).alias("_second"))
    gap = F.col("_second.ts") - F.col("_visit.start_ts")
    return agg.select("mid", F.col("_visit.start_ts").alias("start_ts"),
                      F.col("_visit.entry_kafka_partition").alias("entry_kafka_partition"),
                      F.col("_visit.entry_kafka_offset").alias("entry_kafka_offset"),
                      F.col("_visit.entry_page_id").alias("entry_page"), "pages",
                      F.col("dur_sum").cast("bigint").alias("dur_sum"), "end_ts",
                      (F.col("_second").isNull() | (gap >= within_ms)).alias("is_bounce"))


def late_page_records(pages_with_arrival: DataFrame, window_ms: int = 10_000, delay_ms: int = 2_000) -> DataFrame:
    """Page records a windowed stream with a bounded-disorder watermark would drop.

    The watermark before a record is the greatest ts among earlier arrivals
    minus ``delay_ms``; a record is late when its window has ended by then.
    The arrival order is cut into ranges of about equal row counts, so a log
    that lands all at once is shared out like one that trickles in.
    """
    # Cutting ranges reads the rows twice, so they are written first.
    arrivals = stored(pages_with_arrival.select(*POSITION, "mid", "page_id", "ts", "kafka_ts"), "arrivals")
    ranges = stored(arrivals.repartitionByRange(*ARRIVAL).withColumn("_range", F.spark_partition_id()), "arrival-ranges")
    scanned = running_max_before(ranges, "ts", ARRIVAL, F.col("_range"), "_max_before")
    wm = F.col("_max_before") - delay_ms
    window_end = F.col("ts") - F.pmod(F.col("ts"), F.lit(window_ms)) + window_ms
    return (scanned.withColumn("watermark", wm).filter(window_end <= F.col("watermark"))
            .select(*POSITION, "mid", "page_id", "ts", "kafka_ts", "watermark"))


def user_login_detail(pages: DataFrame, gap_ms: int = 7 * 86_400_000) -> DataFrame:
    """Each user's first login of each business day, with the returning flag."""
    logins = pages.filter(F.col("uid").isNotNull()
                          & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))
    daily = first_per_key(logins.select("uid", "ts", *POSITION).withColumn("login_date", business_date("ts")),
                          ["uid", "login_date"], EVENT_ORDER)
    flagged = flag_returning(daily, "uid", "login_date", "ts", gap_ms)
    return flagged.select("uid", "login_date", *POSITION, "ts", "previous_login_date", "is_returning")


def keyword_tokens(pages: DataFrame, segment_dict: DataFrame) -> DataFrame:
    """Words of the keywords typed on the search page, one row per occurrence."""
    searches = pages.filter((F.col("item_type") == "keyword") & (F.col("last_page_id") == "search")
                            & F.col("item").isNotNull())
    toks = tokenize(searches, "item", segment_dict, [*POSITION, "ts"])
    return toks.select(*POSITION, F.col("position").cast("int").alias("position"), "word", "ts")


def display_action_interval_join(actions: DataFrame, displays: DataFrame, band_ms: int = 2_000) -> DataFrame:
    """Product actions matched to displays of the same product and device within the band."""
    a = (actions.filter(F.col("item_type") == "sku_id")
         .select(F.col("kafka_partition").alias("a_partition"), F.col("kafka_offset").alias("a_offset"),
                 F.col("element").alias("a_element"), F.col("mid").alias("a_mid"),
                 F.col("item").alias("a_item"), "action_id",
                 F.coalesce("action_ts", "ts").alias("action_time")))
    d = (displays.filter(F.col("item_type") == "sku_id")
         .select(F.col("kafka_partition").alias("d_partition"), F.col("kafka_offset").alias("d_offset"),
                 F.col("element").alias("d_element"), F.col("mid").alias("d_mid"),
                 F.col("item").alias("d_item"), "display_type", F.col("ts").alias("display_ts")))
    j = interval_join(d, a, [("d_mid", "a_mid"), ("d_item", "a_item")], "display_ts", "action_time",
                      -band_ms, band_ms)
    return j.select("a_partition", "a_offset", "a_element", "d_partition", "d_offset", "d_element",
                    F.col("a_mid").alias("mid"), F.col("a_item").alias("item"), "action_id", "display_type",
                    "action_time", "display_ts")


def log_quality_hourly(app_log: DataFrame, recs: DataFrame, dirty: DataFrame,
                       late_after_ms: int = 60_000) -> DataFrame:
    """Hourly arrival volume, malformed values, repeats and late records."""
    def hour(c):
        ms = F.unix_millis(c)
        return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    rows = app_log.select(hour("kafka_ts").alias("hour"), one.alias("records"), z.alias("malformed"),
                          z.alias("repeats"), z.alias("late"))
    bad = dirty.select(hour("kafka_ts").alias("hour"), z.alias("records"),
                       (F.col("reason") == "malformed").cast("bigint").alias("malformed"),
                       (F.col("reason") == "repeat").cast("bigint").alias("repeats"), z.alias("late"))
    late = recs.select(hour("kafka_ts").alias("hour"), z.alias("records"), z.alias("malformed"), z.alias("repeats"),
                       ((F.unix_millis("kafka_ts") - F.col("ts")) > late_after_ms).cast("bigint").alias("late"))
    allrows = rows.unionByName(bad).unionByName(late)
    return allrows.groupBy("hour").agg(*[F.sum(c).cast("bigint").alias(c)
                                         for c in ("records", "malformed", "repeats", "late")])
