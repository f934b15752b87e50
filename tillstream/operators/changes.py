"""Operators over the change-stream envelope.

A change row is ``database, table, type, ts, xid, commit, data, old`` plus its
topic position.  The topic re-sends short runs of rows at new offsets; such
copies are equal in every column but ``kafka_offset`` and count once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import to_long

ENVELOPE = ["database", "table", "type", "ts", "xid", "commit", "kafka_partition"]


def distinct_changes(df: DataFrame) -> DataFrame:
    """Collapse re-sent copies: one row per change, at its first offset.

    Maps cannot be grouping keys, so ``data`` and ``old`` are keyed by their
    JSON text.  The aggregate is partial (map-side), so a change sent many
    times costs one row per task before the shuffle.
    """
    keyed = df.withColumn("_data_key", F.to_json("data")).withColumn("_old_key", F.to_json("old"))
    return (keyed.groupBy(*ENVELOPE, "_data_key", "_old_key")
            .agg(F.min("kafka_offset").alias("kafka_offset"),
                 F.any_value("data").alias("data"),
                 F.any_value("old").alias("old"))
            .drop("_data_key", "_old_key"))


def change_digest() -> Column:
    """A hash of every column but the offset: equal for a change and its re-sent copies."""
    return F.xxhash64(*ENVELOPE, F.to_json("data"), F.to_json("old"))


def select_changes(df: DataFrame, table: str | Iterable[str] | None = None,
                   types: str | Iterable[str] | None = None, where: Column | None = None,
                   distinct: bool = True) -> DataFrame:
    """Changes of some tables and change types, copies collapsed.

    Filters run before the de-duplication: they are deterministic functions
    of a row, so copies pass or fail together, and the table and type
    predicates reach the parquet scan.
    """
    if table is not None:
        tables = [table] if isinstance(table, str) else list(table)
        df = df.filter(F.col("table").isin(tables))
    if types is not None:
        kinds = [types] if isinstance(types, str) else list(types)
        df = df.filter(F.col("type").isin(kinds))
    if where is not None:
        df = df.filter(where)
    return distinct_changes(df) if distinct else df


def moves_to(column: str, value: str) -> Column:
    """An update that sets ``column`` to ``value`` from a previous value."""
    return ((F.col("type") == "update") & (F.col("data")[column] == value)
            & F.col("old")[column].isNotNull())


def status_transition(df: DataFrame, column: str, to: str) -> DataFrame:
    """Keep updates where ``data[column] = to`` and ``old[column]`` is set."""
    return df.filter(moves_to(column, to))


def change_delta(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Insert gives the value; update gives new minus old, kept when positive.

    Updates whose ``old`` does not hold the column are not increases and drop.
    """
    new = to_long(F.col("data")[column])
    old = to_long(F.col("old")[column])
    delta = (F.when(F.col("type") == "insert", new)
             .when(F.col("type") == "update", new - old))
    keep = ((F.col("type") == "insert")
            | ((F.col("type") == "update") & F.map_contains_key("old", column) & ((new - old) > 0)))
    return df.filter(keep).withColumn(alias or column, delta)


def data_columns(names: Iterable[str], prefix: str = "") -> list[Column]:
    """Project ``data`` keys as string columns."""
    return [F.col("data")[n].alias(prefix + n) for n in names]
