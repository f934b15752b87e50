"""Event-time tumbling windows and measure unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.time import window_start_ms

WINDOW_MS = 10_000


def tumble(df: DataFrame, event_ms: str | Column, aggs: Sequence[Column],
           keys: Sequence[str | Column] = (), size_ms: int = WINDOW_MS,
           watermark: str | None = None) -> DataFrame:
    """Tumbling ``size_ms`` windows keyed by ``keys``, stamped with ``stt``/``edt``.

    Windows are half-open, epoch-aligned and only exist when they hold rows.
    In batch the window start is integer arithmetic on the event time, so
    partial aggregation happens before the shuffle.  On a stream the event
    time gets a watermark of ``watermark`` (default 2 seconds) and Spark's
    ``window`` groups it, so closed windows are emitted and their state freed.
    """
    ev = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if df.isStreaming:
        timed = with_event_time(df.withColumn("_event_ms", ev), "_event_ms", "ms", watermark or "2 seconds",
                                "_event_time").drop("_event_ms")
        out = (timed.groupBy(F.window("_event_time", f"{size_ms} milliseconds").alias("_w"), *key_cols)
               .agg(*aggs))
        return out.select(F.col("_w.start").alias("stt"), F.col("_w.end").alias("edt"),
                          *[c for c in out.columns if c != "_w"])
    out = (df.groupBy(window_start_ms(ev, size_ms).alias("_w"), *key_cols).agg(*aggs))
    return out.select(F.timestamp_millis("_w").alias("stt"),
                      F.timestamp_millis(F.col("_w") + size_ms).alias("edt"),
                      *[c for c in out.columns if c != "_w"])


def tumble_distinct(df: DataFrame, event_ms: str | Column, column: str, alias: str,
                    keys: Sequence[str | Column] = (), size_ms: int = WINDOW_MS,
                    watermark: str | None = None) -> DataFrame:
    """Exact distinct count of ``column`` per window and key.

    Batch uses ``count_distinct`` (partially aggregated on the distinct key);
    streams reject distinct aggregates, so a stream keeps the window's set of
    values and reports its size.
    """
    agg = (F.size(F.collect_set(column)).cast("bigint") if df.isStreaming
           else F.count_distinct(column)).alias(alias)
    return tumble(df, event_ms, [agg], keys, size_ms, watermark)


def with_event_time(df: DataFrame, column: str, unit: str = "ms", delay: str = "2 seconds",
                    alias: str = "event_time") -> DataFrame:
    """Event time from epoch ms, epoch seconds or local text, with a watermark on streams."""
    from tillstream.functions.time import local_text_to_millis
    c = F.col(column)
    ms = {"ms": c, "s": c * 1000, "text": local_text_to_millis(c)}[unit]
    out = df.withColumn(alias, F.timestamp_millis(ms))
    return out.withWatermark(alias, delay) if df.isStreaming else out


def union_measures(*dfs: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Union by name; measures a part lacks become 0."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    for m in measures:
        out = out.withColumn(m, F.coalesce(F.col(m), F.lit(0).cast("bigint")))
    return out
