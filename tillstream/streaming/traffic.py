"""Streaming traffic windows with a bounded-disorder watermark and allowed lateness.

Page records are counted per 10-second window and (version, channel,
province, new-visitor flag).  The event-time watermark trails the greatest
seen ``ts`` by the disorder bound plus the allowed lateness (15 s + 2 s), so
a late record whose window is still within the allowance updates it, and
update mode re-emits the corrected window; a record for a window beyond the
allowance is dropped by the stream (``late_page_records`` reports those).
Each micro-batch's updated windows go to a ``SummaryStore`` keyed by window
and dimensions, where the newest write wins.

The stream counts records as they arrive: it does not collapse re-sent
copies or repair the new-visitor flag, which need unbounded per-value and
per-device state; the batch job ``traffic_channel_window`` does both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.records import parse_json
from tillstream.operators.windows import tumble
from tillstream.sources.sinks import SummaryStore

KEYS = ["vc", "ch", "ar", "is_new"]
MEASURES = ["sv_ct", "pv_ct", "dur_sum"]


def page_stream(log: DataFrame) -> DataFrame:
    """Page records of a log stream (``kafka_partition, kafka_offset, kafka_ts, value``)."""
    parsed = parse_json(log).filter("is_record").filter(F.col("r.start").isNull())
    return parsed.select(*[F.col(f"r.common.{k}").alias(k) for k in KEYS],
                         F.col("r.page.last_page_id").alias("last_page_id"),
                         F.col("r.page.during_time").alias("during_time"), F.col("r.ts").alias("ts"))


def traffic_windows(pages: DataFrame, delay: str = "15 seconds", lateness: str = "2 seconds") -> DataFrame:
    rows = pages.select(*KEYS, "ts", F.lit(1).cast("bigint").alias("pv_ct"),
                        F.col("last_page_id").isNull().cast("bigint").alias("sv_ct"),
                        F.coalesce("during_time", F.lit(0)).alias("dur_sum"))
    watermark = f"{_seconds(delay) + _seconds(lateness)} seconds"
    out = tumble(rows, "ts", [F.sum(m).cast("bigint").alias(m) for m in MEASURES], KEYS, watermark=watermark)
    return out.select("stt", "edt", *KEYS, *MEASURES)


def _seconds(text: str) -> int:
    n, unit = text.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60}[unit]


def start_traffic_windows(log: DataFrame, store: SummaryStore, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming query; its offsets and window state live in ``checkpoint``."""
    agg = traffic_windows(page_stream(log))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: store.write(batch, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()
