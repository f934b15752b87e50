"""Output stores.

Nothing here deletes or overwrites data: every write goes to a folder made
for that write, and readers resolve versions.

``SummaryStore`` keeps window summaries.  Each write (a batch job run or a
streaming micro-batch) lands in ``batch=<id>/attempt=<uuid>``; the readable
summary is the row written last per window and key, whichever job wrote it, so
re-running a batch id writes an identical attempt and leaves the summary unchanged.

``write_topic`` appends rows as JSON text, ``write_table`` writes one
output of a run, and ``latest_view`` reads a keyed changelog as its latest
row per key (an upsert topic as its reader sees it).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.ordered import latest_per_key


def write_table(df: DataFrame, path: str) -> str:
    """Write one output to a new folder (fails rather than replacing data)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_topic(df: DataFrame, path: str) -> None:
    """Append rows as JSON text lines (an append-only fact topic)."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("append").text(path)


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict:
    """Options for writing a ``value`` (and optional ``key``) column to Kafka."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def as_upsert_records(df: DataFrame, key: Sequence[str], deleted=None) -> DataFrame:
    """Key and JSON value for an upsert topic; a deleted row has a null value (tombstone)."""
    value = F.to_json(F.struct(*df.columns))
    if deleted is not None:
        value = F.when(~deleted, value)
    return df.select(F.to_json(F.struct(*key)).alias("key"), value.alias("value"))


def latest_view(changelog: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """An upsert changelog as its readers see it: newest row per key."""
    return latest_per_key(changelog, list(key), list(version))


class SummaryStore:
    """Window summaries keyed by window start and dimensions; newest write wins."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> str:
        target = f"{self.path}/batch={int(batch_id):012d}/attempt={uuid.uuid4().hex}"
        stamped = df.withColumn("ts", F.unix_millis(F.current_timestamp()))
        stamped.write.mode("errorifexists").parquet(target)
        return target

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path)
        columns = [c for c in rows.columns if c not in ("batch", "attempt", "ts")]
        latest = latest_per_key(rows, self.keys, ["ts", "batch", "attempt"])
        return latest.select(*columns)


class DimensionStore:
    """Dimension rows keyed by (sink_table, pk); the last change by topic order wins.

    Each write lands in its own ``batch=<id>/attempt=<uuid>`` folder.  Rows carry
    the ``change`` hash of their topic row: a change stored more than once, by a
    replayed micro-batch or a copy at a new offset, counts at its first offset.
    """

    ORDER = ["ts", "kafka_partition", "kafka_offset"]

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, routed: DataFrame, batch_id: int) -> str:
        target = f"{self.path}/batch={int(batch_id):012d}/attempt={uuid.uuid4().hex}"
        routed.select("sink_table", "pk", "data", "change", *self.ORDER).write.mode("errorifexists").parquet(target)
        return target

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path).drop("batch", "attempt")
        once = rows.groupBy("sink_table", "pk", "change", "ts", "kafka_partition").agg(
            F.min("kafka_offset").alias("kafka_offset"), F.first("data").alias("data"))
        return latest_per_key(once, ["sink_table", "pk"], self.ORDER).select("sink_table", "pk", "data")
