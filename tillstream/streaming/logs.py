"""Streaming forms of the behaviour-log jobs.

``start_log_split`` parses the log stream, collapses re-sent copies that
arrive within ``copy_window`` of each other (state per value text, freed by
the arrival-time watermark), repairs the new-visitor flag with per-device
state kept without expiry (``applyInPandasWithState``), and writes the five
detail outputs from ``foreachBatch`` into folders per batch id and attempt,
so a restart from the checkpoint neither loses nor repeats output.

``unique_visitor_stream`` keeps the first entry page per device and business
day, with state that expires a day after it was created.
``display_action_stream`` joins product displays and actions of one device
within two seconds; each side's state lives only as long as the band needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tillstream.functions.text import ship_by_value
from tillstream.functions.time import business_date
from tillstream.operators.records import parse_json
from tillstream.plans import logs

DAY_MS = 86_400_000
OFFSET_MS = 8 * 3_600_000

_KEYED = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string, mid string, is_new string, ts bigint"
_STATE = "first_ts bigint, first_visit_day bigint, records bigint"


def _repair_device(key, batches, state):
    """Per device: set the first-visit day from its first record, then demote
    a '1' on any other business day to '0'."""
    if state.exists:
        first_ts, first_day, records = state.get
    else:
        first_ts, first_day, records = None, None, 0
    for pdf in batches:
        pdf = pdf.sort_values(["ts", "kafka_partition", "kafka_offset"], kind="stable")
        days = (pdf["ts"] + OFFSET_MS) // DAY_MS
        timed = pdf[pdf["ts"].notna()]  # a record without a time passes unchanged
        if first_day is None and len(timed):
            head = timed.iloc[0]
            first_ts = int(head["ts"])
            day0 = (first_ts + OFFSET_MS) // DAY_MS
            first_day = day0 if head["is_new"] == "1" else day0 - 1
        demote = (pdf["is_new"] == "1") & days.notna() & (days != first_day)
        pdf = pdf.assign(is_new=pdf["is_new"].where(~demote, "0"))
        records += len(pdf)
        yield pdf
    state.update((first_ts, first_day, records))


def repaired_stream(log: DataFrame, copy_window: str = "15 minutes") -> DataFrame:
    """Kept records of a log stream with the repaired flag, as raw text plus keys."""
    ship_by_value(__name__)
    parsed = parse_json(log).filter("is_record")
    deduped = parsed.withWatermark("kafka_ts", copy_window).dropDuplicatesWithinWatermark(["value"])
    keyed = deduped.select("kafka_partition", "kafka_offset", "kafka_ts", "value",
                           F.col("r.common.mid").alias("mid"), F.col("r.common.is_new").alias("is_new"),
                           F.col("r.ts").alias("ts"))
    return keyed.groupBy("mid").applyInPandasWithState(
        _repair_device, _KEYED, _STATE, "append", GroupStateTimeout.NoTimeout)


def _write_outputs(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        flags = batch.select("kafka_partition", "kafka_offset", F.col("is_new").alias("_repaired"))
        recs = logs.flatten_records(parse_json(batch.drop("is_new", "mid", "ts")).filter("is_record"))
        repaired = (recs.join(flags, ["kafka_partition", "kafka_offset"])
                    .withColumn("is_new", F.col("_repaired")).drop("_repaired"))
        for name, out in logs.split_outputs(repaired).items():
            out.write.mode("errorifexists").parquet(f"{root}/{name}/batch={batch_id:012d}/attempt={attempt}")
    return write


def start_log_split(log: DataFrame, output_root: str, checkpoint: str,
                    copy_window: str = "15 minutes", available_now: bool = True) -> StreamingQuery:
    writer = (repaired_stream(log, copy_window).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(_write_outputs(output_root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_log_quarantine(log: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Side stream of raw values that are not JSON objects, kept with their position."""
    bad = parse_json(log).filter(~F.col("is_record")).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "value", F.lit("malformed").alias("reason"))
    writer = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_split_output(spark, output_root: str, name: str) -> DataFrame:
    """One output of the streaming split; a batch replayed after a failure counts once."""
    rows = spark.read.parquet(f"{output_root}/{name}")
    keep = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(keep, ["batch", "attempt"]).drop("batch", "attempt")


def unique_visitor_stream(pages: DataFrame, state_for: str = "1 day") -> DataFrame:
    """First entry page per device and business day, as pages arrive."""
    entries = (pages.filter(F.col("last_page_id").isNull())
               .withColumn("visit_date", business_date("ts"))
               .withColumn("_event_time", F.timestamp_millis("ts"))
               .withWatermark("_event_time", state_for))
    return entries.dropDuplicatesWithinWatermark(["mid", "visit_date"]).drop("_event_time")


def display_action_stream(actions: DataFrame, displays: DataFrame, band_ms: int = 2_000) -> DataFrame:
    """Stream-stream join of product actions and displays on device and product within the band."""
    a = (actions.filter(F.col("item_type") == "sku_id")
         .select(F.col("mid").alias("a_mid"), F.col("item").alias("a_item"), "action_id",
                 F.coalesce("action_ts", "ts").alias("action_time"))
         .withColumn("_a_time", F.timestamp_millis("action_time"))
         .withWatermark("_a_time", f"{band_ms} milliseconds"))
    d = (displays.filter(F.col("item_type") == "sku_id")
         .select(F.col("mid").alias("d_mid"), F.col("item").alias("d_item"), "display_type",
                 F.col("ts").alias("display_ts"))
         .withColumn("_d_time", F.timestamp_millis("display_ts"))
         .withWatermark("_d_time", f"{band_ms} milliseconds"))
    band = F.expr(f"_a_time BETWEEN _d_time - INTERVAL {band_ms} MILLISECONDS "
                  f"AND _d_time + INTERVAL {band_ms} MILLISECONDS")
    j = a.join(d, (F.col("a_mid") == F.col("d_mid")) & (F.col("a_item") == F.col("d_item")) & band, "inner")
    return j.select(F.col("a_mid").alias("mid"), F.col("a_item").alias("item"), "action_id", "display_type",
                    "action_time", "display_ts")

