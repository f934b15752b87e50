"""Streaming dimension routing.

Each micro-batch of the change stream is routed by the routing config as it
stands when the batch runs (the config is re-read every batch, so a new or
changed config applies from then on), trimmed to the configured columns and
appended to a ``DimensionStore``; readers see the last change per table and
primary key.  Bootstrap markers route nothing; deletes count as upserts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.changes import change_digest
from tillstream.operators.routing import config_versions, route_by_config
from tillstream.plans.dims import ROUTED_TYPES
from tillstream.sources.sinks import DimensionStore


def start_dimension_sink(changes: DataFrame, config: Callable[[], DataFrame], store: DimensionStore,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """``config`` returns the routing-config change records when called."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("type").isin(ROUTED_TYPES)).withColumn("change", change_digest())
        routed = route_by_config(rows, config()).select(
            "sink_table", "pk", F.col("sink_data").alias("data"), "change", "ts", "kafka_partition", "kafka_offset")
        store.write(routed, batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class DimensionTables:
    """One dimension table per sink that the routing config names, each in a folder of its name.

    A sink's table appears, empty at first, with the first batch after its config.
    """

    def __init__(self, root: str, config: Callable[[], DataFrame]) -> None:
        self.root, self._config, self._tables = root.rstrip("/"), config, {}

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Route a batch of changes; only tables that are new or have changes are written."""
        config = self._config()
        rows = changes.filter(F.col("type").isin(ROUTED_TYPES)).withColumn("change", change_digest())
        routed = route_by_config(rows, config).withColumn("data", F.col("sink_data")).persist()
        named = config_versions(config).filter("active AND sink_columns IS NOT NULL").select("sink_table")
        changed = {r[0] for r in routed.select("sink_table").distinct().collect()}
        for sink in {r[0] for r in named.distinct().collect()}:  # one per line of the config
            if sink in changed or sink not in self._tables:
                self._tables[sink] = DimensionStore(f"{self.root}/{sink}")
                self._tables[sink].write(routed.filter(F.col("sink_table") == sink), batch_id)
        routed.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All dimension rows: ``sink_table``, ``pk``, ``data``."""
        return reduce(DataFrame.unionByName, [table.read(spark) for _, table in sorted(self._tables.items())])
