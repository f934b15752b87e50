"""Daily unique visitors kept up to date while the behaviour log arrives.

Each micro-batch adds only the records that could matter: a device's earliest
records, which decide its new-visitor flag, and its earliest entry pages of each
business day.  Readers reduce all batches by the rules of the batch job, so a
late, earlier page replaces the row shown before, and neither the cut into
batches, nor copies, nor a repeated batch change the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.time import business_date
from tillstream.operators.records import parse_json
from tillstream.plans import logs

RAW = ["value", *logs.ARRIVAL]


def _earliest(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows at the smallest ``ts`` of their keys, ties included."""
    first = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(F.struct("ts")).alias("_first"))
    same = F.col("ts").eqNullSafe(F.col("_first.ts"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(first, same, "left_semi")


def deciding_records(log: DataFrame) -> DataFrame:
    """Raw log rows that may decide a device's flag or its visitor row of a day."""
    r = F.col("r")
    rows = parse_json(log.select(*RAW)).filter("is_record").select(
        *RAW, r["common"]["mid"].alias("mid"), r["ts"].alias("ts"), business_date(r["ts"]).alias("day"),
        (r["start"].isNull() & r["page"]["last_page_id"].isNull()).alias("entry"))
    return _earliest(rows, "mid").unionByName(_earliest(rows.filter("entry"), "mid", "day")).select(*RAW)


class VisitorStore:
    """The visitor table, one row per device and business day when read."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, log: DataFrame, batch_id: int) -> None:
        deciding_records(log).write.parquet(f"{self.path}/batch={int(batch_id):012d}/attempt={uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        recs = logs.records(spark.read.parquet(self.path))
        return logs.repaired_visitors(recs, logs.device_first_visit(recs))


def start_unique_visitors(log: DataFrame, store: VisitorStore, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Keep ``store`` up to date from a log stream, resuming from ``checkpoint``."""
    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store.write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
