"""Keyed, ordered operators: first rows, version pick, flags and bounces.

The warehouse has no SQL analytic clauses; its per-key state machines become
aggregates and windows here.  Rows of a key are ordered by event time and a
tie-breaker (their topic position).  Anything that looks at "the first row"
of a key is a partial aggregate (``min`` of a struct whose leading fields
are the ordering), so a key holding a large share of the rows never lands
in one task.  Operators that need a row's successor or predecessor work on
time slices of a key, with just enough overlap for the rule to stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.time import business_date


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str]) -> DataFrame:
    """The first row per key by ``order`` (lexicographic), all columns kept."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else None for k in keys]
    rest = [c for c in df.columns if c not in order and c not in key_names]
    picked = df.groupBy(*key_cols).agg(F.min_by(F.struct(*order, *rest), F.struct(*order)).alias("_first"))
    out_keys = [c for c in picked.columns if c != "_first"]
    return picked.select(*out_keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest])


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """The row with the greatest ``version`` tuple per key (ties: later fields decide)."""
    rest = [c for c in df.columns if c not in version and c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*version, *rest), F.struct(*version)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in version + rest])


def first_visit_state(records: DataFrame, key: str = "mid", ts: str = "ts",
                      tie: Sequence[str] = ("kafka_partition", "kafka_offset"),
                      flag: str = "is_new") -> DataFrame:
    """Per key: first row's ts, first-visit date and record count.

    The first record sets the first-visit date to its business day when its
    flag is '1', else to the day before.
    """
    first = records.groupBy(key).agg(
        F.min(F.struct(ts, *tie, flag)).alias("_f"), F.count(F.lit(1)).alias("records"))
    first_day = business_date(F.col("_f")[ts])
    return first.select(
        key, F.col("_f")[ts].alias("first_ts"),
        F.when(F.col("_f")[flag] == "1", first_day).otherwise(F.date_sub(first_day, 1)).alias("first_visit_date"),
        "records")


def repair_new_flag(records: DataFrame, key: str = "mid", ts: str = "ts",
                    tie: Sequence[str] = ("kafka_partition", "kafka_offset"),
                    flag: str = "is_new", state: DataFrame | None = None) -> DataFrame:
    """Correct the app's new-visitor claim per key.

    After the first record, a '1' on any business day other than the
    first-visit date becomes '0'; other values pass unchanged, so '0' never
    becomes '1'.  The per-key state is a partial aggregate; joining it back
    is a shuffle join whose hot keys AQE splits.  A null key is one group.
    """
    st = state if state is not None else first_visit_state(records, key, ts, tie, flag)
    st = st.select(F.col(key).alias("_state_key"), "first_visit_date")
    joined = records.join(st, records[key].eqNullSafe(st["_state_key"]), "left")
    repaired = (F.when((F.col(flag) == "1") & (business_date(F.col(ts)) != F.col("first_visit_date")), F.lit("0"))
                .otherwise(F.col(flag)))
    return joined.withColumn(flag, repaired).drop("_state_key", "first_visit_date")


def _slices(df: DataFrame, ts: str, slice_ms: int, overlap_ms: int) -> DataFrame:
    """Assign each row to its time slice and copy the first ``overlap_ms`` of a
    slice into the previous one as look-ahead rows (``_own`` false)."""
    sl = F.floor(F.col(ts) / F.lit(slice_ms))
    own = F.struct(sl.alias("_slice"), F.lit(True).alias("_own"))
    ahead = F.struct((sl - 1).alias("_slice"), F.lit(False).alias("_own"))
    places = F.when(F.pmod(F.col(ts), F.lit(slice_ms)) < overlap_ms, F.array(own, ahead)).otherwise(F.array(own))
    return df.select("*", F.inline(places))


def flag_bounces(pages: DataFrame, key: str = "mid", ts: str = "ts",
                 tie: Sequence[str] = ("kafka_partition", "kafka_offset"),
                 is_entry: Column | None = None, within_ms: int = 15_000,
                 slice_ms: int = 300_000, alias: str = "is_bounce") -> DataFrame:
    """All rows, flagged when an entry row's next row of the key is an entry,
    absent, or ``within_ms`` or more later.

    A row's successor only matters when it is closer than ``within_ms``, so
    each key is cut into ``slice_ms`` slices that also see the first
    ``within_ms`` of the next slice.  The successor is a ``lead`` inside a
    slice: exact, and a busy key is spread over many tasks.
    """
    entry = is_entry if is_entry is not None else F.col("last_page_id").isNull()
    cols = pages.columns
    marked = pages.withColumn("_entry", entry)
    sliced = _slices(marked, ts, slice_ms, within_ms)
    w = Window.partitionBy(key, "_slice").orderBy(ts, *tie)
    nxt = F.lead(F.struct(F.col(ts).alias("t"), F.col("_entry").alias("e"))).over(w)
    flagged = sliced.withColumn("_next", nxt)
    bounce = F.col("_entry") & (F.col("_next").isNull() | ((F.col("_next.t") - F.col(ts)) >= within_ms)
                                | F.col("_next.e"))
    return flagged.filter("_own").select(*cols, F.coalesce(bounce, F.lit(False)).alias(alias))


def detect_bounces(pages: DataFrame, *args, **kwargs) -> DataFrame:
    """The rows that ``flag_bounces`` flags, with their own columns."""
    return flag_bounces(pages, *args, **kwargs, alias="_bounce").filter("_bounce").drop("_bounce")


def flag_first_ever(daily: DataFrame, key: str, day: str, alias: str = "is_first_day") -> DataFrame:
    """On one row per key and day: true on the key's earliest day in the input.

    The window holds one row per day of a key, so it is bounded by the days.
    """
    return daily.withColumn(alias, F.col(day) == F.min(day).over(Window.partitionBy(key)))


def flag_returning(daily: DataFrame, key: str, day: str, ts: str, gap_ms: int = 7 * 86_400_000,
                   offset_ms: int = 8 * 3_600_000) -> DataFrame:
    """On one row per key and day: previous active day and a returning flag.

    Returning means ``ts`` minus the business midnight that starts the
    previous active day exceeds ``gap_ms``; never on a key's first day.  A
    key has at most one row per day, so the window is bounded by the days.
    """
    w = Window.partitionBy(key).orderBy(day)
    prev = F.lag(day).over(w)
    out = daily.withColumn("previous_login_date", prev)
    midnight = F.unix_date(F.col("previous_login_date")).cast("bigint") * 86_400_000 - offset_ms
    return out.withColumn("is_returning", F.coalesce((F.col(ts) - midnight) > gap_ms, F.lit(False)))


def visits(pages: DataFrame, key: str = "mid", ts: str = "ts",
           tie: Sequence[str] = ("kafka_partition", "kafka_offset"),
           is_entry: Column | None = None, slice_ms: int = 300_000,
           carry: Sequence[str] = ()) -> DataFrame:
    """Tag each row with the visit it belongs to (``_visit`` struct, null before a
    key's first entry).  A visit is an entry row and the rows after it up to
    the next entry.

    Two-level scan: inside a key's time slice a running ``last`` finds the
    latest entry; per slice the last entry is carried into later slices by a
    window over one summary row per key and slice.  The slice window and the
    carry join share their partitioning (a null-safe form of the string key
    plus the slice), so the rows are shuffled once.  ``carry`` names entry
    columns kept in the visit struct.
    """
    entry = is_entry if is_entry is not None else F.col("last_page_id").isNull()
    marked = (pages.withColumn("_entry", entry)
              .withColumn("_slice", F.floor(F.col(ts) / F.lit(slice_ms)))
              .withColumn("_k", F.coalesce(F.col(key), F.lit("")))
              .withColumn("_kn", F.col(key).isNull()))
    ekey = F.struct(F.col(ts).alias("start_ts"), *[F.col(t).alias(f"entry_{t}") for t in tie],
                    *[F.col(c).alias(f"entry_{c}") for c in carry])
    running = (Window.partitionBy("_k", "_kn", "_slice").orderBy(ts, *tie)
               .rowsBetween(Window.unboundedPreceding, 0))
    local = marked.withColumn("_local", F.last(F.when(F.col("_entry"), ekey), ignorenulls=True).over(running))
    # One summary row per key and slice: the slice's last entry (null when it
    # has none); the carry-in is the last entry of the slices before it.
    summary = marked.groupBy("_k", "_kn", "_slice").agg(
        F.max(F.when(F.col("_entry"), ekey)).alias("_slice_last"))
    before = Window.partitionBy("_k", "_kn").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_k", "_kn", "_slice",
                             F.last("_slice_last", ignorenulls=True).over(before).alias("_carry"))
    tagged = local.join(carried, ["_k", "_kn", "_slice"], "left")
    return tagged.withColumn("_visit", F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_local", "_carry", "_slice", "_k", "_kn")


def running_max_before(df: DataFrame, value: str, order: Sequence[str], slice_col: Column,
                       alias: str = "max_before") -> DataFrame:
    """The greatest ``value`` over all rows strictly earlier in a global order.

    Two-level prefix scan: a window inside each slice of the order gives the
    local running maximum; one summary row per slice, scanned in slice order,
    gives each slice's carry-in.  Only the summaries (one row per slice, a
    count bounded by the time span) pass through a single ordered window.
    """
    marked = df.withColumn("_slice", slice_col)
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = marked.withColumn("_local_max", F.max(value).over(inside))
    summary = marked.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry", F.max("_slice_max").over(before)).select("_slice", "_carry")
    out = local.join(carry, "_slice", "left")
    return (out.withColumn(alias, F.greatest(F.col("_local_max"), F.col("_carry")))
            .drop("_slice", "_local_max", "_carry"))
