"""Dimensions and change-stream bookkeeping.

Catalogue and province changes are routed into dimension tables by the
routing config in force at their time, trimmed to the configured columns and
upserted by primary key (deletes count as upserts, so old facts still
resolve).  The wide product dimension resolves the product line, brand and
three category levels by left lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.values import to_decimal
from tillstream.operators.changes import ENVELOPE, change_digest, distinct_changes, select_changes
from tillstream.operators.lookups import enrich
from tillstream.operators.ordered import latest_per_key
from tillstream.operators.routing import configured_tables, current_config, route_by_config

ROUTED_TYPES = ["insert", "update", "delete", "bootstrap-insert"]
MARKERS = ["bootstrap-start", "bootstrap-complete"]


def change_topic(db: DataFrame, catalog: DataFrame) -> DataFrame:
    """The change topic: business partitions and the catalogue partition."""
    return db.unionByName(catalog)


def routing_config_current(config_changes: DataFrame) -> DataFrame:
    return current_config(config_changes)


def dimension_sink(changes: DataFrame, config_changes: DataFrame) -> DataFrame:
    """One row per (sink_table, pk): the last routed change's trimmed data.

    Tables without a routing config are left out before copies are collapsed, so
    the large business tables aren't shuffled.
    """
    wanted = changes.join(configured_tables(config_changes), changes["table"] == F.col("source_table"), "left_semi")
    routed = route_by_config(select_changes(wanted, types=ROUTED_TYPES), config_changes)
    rows = routed.select("sink_table", "pk", "ts", "kafka_partition", "kafka_offset", F.col("sink_data").alias("data"))
    last = latest_per_key(rows, ["sink_table", "pk"], ["ts", "kafka_partition", "kafka_offset"])
    return last.select("sink_table", "pk", "data")


def dimension(dims: DataFrame, sink_table: str, columns: dict[str, str]) -> DataFrame:
    """One dimension table as columns: ``pk`` plus data keys renamed."""
    d = dims.filter(F.col("sink_table") == sink_table)
    return d.select("pk", *[F.col("data")[k].alias(v) for k, v in columns.items()])


def sku_dimension_wide(dims: DataFrame) -> DataFrame:
    """Product dimension with spu, brand and category names resolved (left lookups)."""
    sku = dimension(dims, "dim_sku_info", {"sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "trademark_id",
                                           "category3_id": "category3_id"}).withColumnRenamed("pk", "sku_id")
    spu = dimension(dims, "dim_spu_info", {"spu_name": "spu_name"})
    tm = dimension(dims, "dim_base_trademark", {"tm_name": "trademark_name"})
    c3 = dimension(dims, "dim_base_category3", {"name": "category3_name", "category2_id": "category2_id"})
    c2 = dimension(dims, "dim_base_category2", {"name": "category2_name", "category1_id": "category1_id"})
    c1 = dimension(dims, "dim_base_category1", {"name": "category1_name"})
    out = enrich(sku, spu, "spu_id", {"spu_name": "spu_name"}, "pk")
    out = enrich(out, tm, "trademark_id", {"trademark_name": "trademark_name"}, "pk")
    out = enrich(out, c3, "category3_id", {"category3_name": "category3_name", "category2_id": "category2_id"}, "pk")
    out = enrich(out, c2, "category2_id", {"category2_name": "category2_name", "category1_id": "category1_id"}, "pk")
    out = enrich(out, c1, "category1_id", {"category1_name": "category1_name"}, "pk")
    return out.select("sku_id", "sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name", "category3_id",
                      "category3_name", "category2_id", "category2_name", "category1_id", "category1_name")


def province_names(dims: DataFrame) -> DataFrame:
    return dimension(dims, "dim_base_province", {"name": "province_name"})


def source_table_snapshot(db: DataFrame) -> DataFrame:
    """Current state of every business table replayed from its changes."""
    rows = distinct_changes(db).select("table", F.col("data")["id"].alias("id"), "type", "data",
                                       "kafka_partition", "kafka_offset")
    return snapshot_view(latest_per_key(rows, ["table", "id"], ["kafka_partition", "kafka_offset"]))


def snapshot_state(db: DataFrame) -> DataFrame:
    """Stored snapshot: one row per change, with ``type`` and ``data`` only for the latest of each id.

    The older changes keep their hash and first topic position, by which a copy
    that is sent again later is recognised.
    """
    return _current(db.select("table", F.col("data")["id"].alias("id"), change_digest().alias("change"),
                              "kafka_partition", "kafka_offset", "type", "data"))


def _current(rows: DataFrame) -> DataFrame:
    place = ["kafka_partition", "kafka_offset"]
    once = rows.groupBy("table", "id", "change", "kafka_partition").agg(
        F.min("kafka_offset").alias("kafka_offset"),
        F.first(F.when(F.col("type").isNotNull(), F.struct("type", "data")), ignorenulls=True).alias("row"))
    newest = once.filter("row is not null").groupBy("table", "id").agg(F.max(F.struct(*place)).alias("newest"))
    newest = newest.select(F.col("table").alias("_table"), F.col("id").alias("_id"), "newest")
    row = F.when(F.col("newest") == F.struct(*place), F.col("row"))
    return (once.join(newest, F.col("table").eqNullSafe(F.col("_table")) & F.col("id").eqNullSafe(F.col("_id")), "left")
            .select("table", "id", "change", *place, row["type"].alias("type"), row["data"].alias("data")))


def merge_snapshot(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a stored snapshot.

    The newest change per (table, id) by first topic position wins.  Merging a
    change again, whether the same row or a copy at a new offset, leaves the
    snapshot as it is.  Deletes stay as the row's last change and are hidden by
    ``snapshot_view``.
    """
    return _current(stored.unionByName(snapshot_state(changes)))


def snapshot_view(state: DataFrame) -> DataFrame:
    return state.filter(F.col("type") != "delete").select("table", "id", "data")


def change_stream_validation(changes: DataFrame) -> DataFrame:
    """Topic rows that carry no data change: bootstrap markers and re-sent copies.

    A copy is found by position: rows not at the first offset of their
    change.  The anti-join is on the unique topic position, so a change sent
    very many times does not concentrate in one task.
    """
    kept = distinct_changes(changes).select("kafka_partition", "kafka_offset")
    marker = changes.filter(F.col("type").isin(MARKERS)).select(
        "kafka_partition", "kafka_offset", "table", "type", F.lit("bootstrap_marker").alias("reason"))
    repeats = (changes.filter(~F.col("type").isin(MARKERS))
               .join(kept, ["kafka_partition", "kafka_offset"], "left_anti")
               .select("kafka_partition", "kafka_offset", "table", "type", F.lit("repeat").alias("reason")))
    return marker.unionByName(repeats)


def change_volume_hourly(changes: DataFrame) -> DataFrame:
    """Hourly distinct changes and extra copies per table and change type."""
    keyed = changes.withColumn("_d", F.to_json("data")).withColumn("_o", F.to_json("old"))
    per_change = keyed.groupBy(*ENVELOPE, "_d", "_o").agg(F.count(F.lit(1)).alias("_copies"))
    hour = F.timestamp_seconds(F.col("ts") - F.pmod(F.col("ts"), F.lit(3600)))
    return (per_change.groupBy(hour.alias("hour"), "table", "type")
            .agg(F.count(F.lit(1)).alias("changes"), F.sum(F.col("_copies") - 1).cast("bigint").alias("repeats")))


def sku_price_history(catalog: DataFrame, slice_s: int = 86_400) -> DataFrame:
    """One row per price in force per product, with its validity interval.

    A row is kept when its price differs from the previous row's (the first
    row of a product is always kept); ``valid_to`` is the next kept row's ts.
    Both neighbours may lie any distance away, so each product is cut into
    ``slice_s`` slices: inside a slice ``lag``/``lead`` find them, and one
    summary row per product and slice carries the last row into later slices
    and the first kept row into earlier ones.  A product with a very large
    share of the updates is spread over many tasks.
    """
    rows = select_changes(catalog, "sku_info", ["bootstrap-insert", "insert", "update"]).select(
        F.col("data")["id"].alias("sku_id"), "ts", "kafka_offset", to_decimal(F.col("data")["price"]).alias("price"))
    keys = ["_k", "_kn", "_s"]
    rows = (rows.withColumn("_k", F.coalesce("sku_id", F.lit(""))).withColumn("_kn", F.col("sku_id").isNull())
            .withColumn("_s", F.floor(F.col("ts") / F.lit(slice_s))))
    inside = Window.partitionBy(*keys).orderBy("ts", "kafka_offset")
    per_key = Window.partitionBy("_k", "_kn").orderBy("_s")

    last_rows = rows.groupBy(*keys).agg(F.max_by(F.struct("price"), F.struct("ts", "kafka_offset")).alias("_last"))
    carry_prev = last_rows.select(*keys, F.last("_last").over(
        per_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    with_prev = rows.withColumn("_prev_in", F.lag(F.struct("price")).over(inside)).join(carry_prev, keys, "left")
    prev = F.coalesce("_prev_in", "_carry")
    kept = with_prev.filter(prev.isNull() | ~prev["price"].eqNullSafe(F.col("price"))).drop("_prev_in", "_carry")

    first_kept = kept.groupBy(*keys).agg(F.min(F.struct("ts", "kafka_offset")).alias("_first"))
    carry_next = first_kept.select(*keys, F.first("_first").over(
        per_key.rowsBetween(1, Window.unboundedFollowing)).alias("_next"))
    out = kept.withColumn("_lead_in", F.lead("ts").over(inside)).join(carry_next, keys, "left")
    return out.select("sku_id", F.col("ts").alias("valid_from"), "price",
                      F.coalesce("_lead_in", F.col("_next.ts")).alias("valid_to"))
