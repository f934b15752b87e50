"""Tables that streaming jobs keep between micro-batches.

Rows have a key and a business day.  Each batch appends the rows it changes; readers see
the newest row of every key.  Days are partitions, so a batch reads the days it touches
and no others, however long the stream has run.  A batch that is repeated after a failure
reads the table as it stood before (``before``) and writes the same rows again, so it
changes nothing.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.time import business_date
from tillstream.operators.ordered import latest_per_key

VERSION = ["batch", "attempt"]
UNDATED = dt.date(1970, 1, 1)
BUCKETS = 1 << 14


def day_of(ts_ms: Column | str) -> Column:
    """The business day of an event; events without a time share one early day."""
    return F.coalesce(business_date(ts_ms), F.lit(UNDATED))


def days_in(df: DataFrame, *days: Column) -> list[dt.date]:
    """The distinct days of some rows: a few, whatever the number of rows."""
    return sorted(r[0] for r in df.select(F.explode(F.array(*days)).alias("day")).distinct().collect())


def touching(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose values of ``keys``' columns occur there; nulls match nulls."""
    side = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns]).distinct()
    same = F.lit(True)
    for c in keys.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.join(side, same, "left_semi")


def near(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose values of ``keys``' columns may occur there: all of ``touching`` and some others.

    Values are compared by hash buckets, whose list is small enough for every task, so the rows
    stay where they are.  For comparing two states of a table, in which the others are equal.
    """
    bucket = F.pmod(F.xxhash64(*keys.columns), F.lit(BUCKETS))
    found = keys.select(bucket.alias("_bucket")).distinct()
    return df.join(F.broadcast(found), bucket == F.col("_bucket"), "left_semi")


class StateTable:
    """Keyed rows by business day; ``schema`` must hold a ``day`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> None:
        self.path, self.keys = path, list(keys)
        self.columns = [f.name for f in schema.fields]
        self._schema = StructType([*schema.fields]).add("batch", "long").add("attempt", "string")
        self._spark = spark
        self._write(spark.createDataFrame([], self._schema), "ignore")

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).partitionBy("day").parquet(self.path)

    def write(self, df: DataFrame, batch: int, gather: bool = True) -> None:
        """Add the rows that a batch changes; they replace those of earlier batches.

        ``gather`` brings each day's rows together first, for fewer files; rows that come
        straight from a topic's files are few files anyway.
        """
        tagged = df.select(*self.columns).withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
        self._write(tagged.hint("rebalance", F.col("day")) if gather else tagged, "append")

    def rows(self, days: Sequence[dt.date] | None = None, before: int | None = None) -> DataFrame:
        """All rows written for some days, replaced ones included."""
        df = self._spark.read.schema(self._schema).parquet(self.path)
        if days is not None:
            df = df.filter(F.col("day").isin(list(days)))
        return df if before is None else df.filter(F.col("batch") < before)

    def read(self, days: Sequence[dt.date] | None = None, before: int | None = None,
             touched: DataFrame | None = None) -> DataFrame:
        """The newest row per key, of some days and (``touched``) near some values of key columns only."""
        df = self.rows(days, before)
        if touched is not None:
            df = near(df, touched)
        return latest_per_key(df, self.keys, VERSION).select(*self.columns)
