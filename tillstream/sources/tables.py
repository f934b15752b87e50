"""Readers for the warehouse's raw inputs.

The two topics land as tables with their Kafka position (``kafka_partition``,
``kafka_offset``) and the record itself: ``app_log.value`` is JSON text and
the change tables carry a Maxwell-style envelope with ``data``/``old`` maps.
The same readers accept a live Kafka topic (``read_topic``) or a JDBC table
(``read_table``); the batch jobs only need DataFrames of the same shape.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("app_log", "db_changes", "catalog_changes", "config_changes",
              "base_dic", "segment_dict")

CHANGE_SCHEMA = ("database string, `table` string, type string, ts bigint, xid bigint, "
                 "commit boolean, data map<string,string>, old map<string,string>")


def read_parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily loaded raw inputs under one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.source_dir, name)

    @cached_property
    def app_log(self) -> DataFrame:
        return self.table("app_log")

    @cached_property
    def db_changes(self) -> DataFrame:
        return self.table("db_changes")

    @cached_property
    def catalog_changes(self) -> DataFrame:
        return self.table("catalog_changes")

    @cached_property
    def config_changes(self) -> DataFrame:
        return self.table("config_changes")

    @cached_property
    def base_dic(self) -> DataFrame:
        return self.table("base_dic")

    @cached_property
    def segment_dict(self) -> DataFrame:
        return self.table("segment_dict")


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", schema: str | None = None) -> DataFrame:
    """A Kafka topic as a stream of ``kafka_partition, kafka_offset, kafka_ts, value``.

    Offsets are tracked in the streaming query's checkpoint, so a restarted
    query resumes where it stopped.  Null values (tombstones) become null
    records rather than empty strings.  With ``schema`` (a DDL string) the
    change-stream envelope is parsed into typed columns.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    df = raw.select(F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"),
                    F.col("timestamp").alias("kafka_ts"),
                    F.col("value").cast("string").alias("value"))
    if schema:
        df = df.select("kafka_partition", "kafka_offset", "kafka_ts",
                       F.from_json("value", schema).alias("r")).select(
            "r.*", "kafka_partition", "kafka_offset")
    return df


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A relational table (for example the code dictionary) over JDBC."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
