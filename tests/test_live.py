"""Live summaries equal the batch jobs for any cut into batches, after restarts and repeated batches."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tillstream import jobs
from tillstream.plans import dims
from tillstream.sources.tables import Tables
from tillstream.streaming import live
from tillstream.streaming.state import near

from .support import assert_same_rows, rows_of_spark


def same(got, want):
    columns = [c for c in want.columns if c in got.columns and c != "row_op_ts"]
    assert_same_rows(rows_of_spark(got, columns), rows_of_spark(want, columns))


def cut(df, parts, i):
    """Rows in no order of time, so that every batch has late ones."""
    return df.filter(F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(parts)) == i)


@pytest.mark.parametrize("dataset", ["data_root_sample", "odd"])
def test_log_summaries_with_late_rows_and_a_repeated_batch(spark, request, dataset):
    source, root = request.getfixturevalue(dataset), tempfile.mkdtemp(prefix="tillstream-live-")
    t = Tables(spark, source)
    for i in (0, 1, 1):  # the second batch runs again, by a new process, as after a failure
        keeper = live.LogSummaries(spark, root, t.app_log.schema, t.segment_dict)
        keeper.update(cut(t.app_log, 2, i), i)
    for name in live.LOG_SUMMARIES:
        same(keeper.summaries.read(name), getattr(jobs, name)(spark, source))
    same(keeper.dirty.read(), jobs.log_dirty_records(spark, source))
    for name, details in keeper.details().items():
        same(details, getattr(jobs, f"{name}_log")(spark, source))


@pytest.mark.parametrize("dataset", ["data_root_sample", "odd"])
def test_change_summaries_with_late_rows_and_a_repeated_batch(spark, request, dataset):
    source, root = request.getfixturevalue(dataset), tempfile.mkdtemp(prefix="tillstream-live-")
    t = Tables(spark, source)
    names = dims.province_names(jobs.dimension_sink(spark, source))
    for i in (0, 1, 1):
        keeper = live.OrderSummaries(spark, root, t.db_changes.schema, t.base_dic,
                                     jobs.sku_dimension_wide(spark, source), names)
        keeper.update(cut(t.db_changes, 2, i), i)
    for name in live.CHANGE_SUMMARIES:
        same(keeper.summaries.read(name), getattr(jobs, name)(spark, source))
    same(keeper.sku_order_window(), jobs.sku_order_window(spark, source))
    same(keeper.lines["order_detail"].read(), jobs.order_detail(spark, source))
    same(keeper.lines["payment_success_detail"].read(), jobs.payment_success_detail(spark, source))


def test_every_sink_has_a_table_of_its_name(spark, data_root_sample, tmp_path):
    from tillstream.streaming.dimensions import DimensionTables
    t = Tables(spark, data_root_sample)
    tables = DimensionTables(str(tmp_path), lambda: t.config_changes)
    tables.update(t.catalog_changes.filter("false"), 0)
    sinks = {r[0] for r in dims.routing_config_current(t.config_changes).filter("sink_columns IS NOT NULL").select(
        "sink_table").collect()}
    assert sinks and sinks <= {p.name for p in tmp_path.iterdir()}
    assert tables.read(spark).count() == 0


def test_columns_that_are_not_read_are_not_moved(spark, data_root_sample, tmp_path):
    t = Tables(spark, data_root_sample)
    keeper = live.LogSummaries(spark, str(tmp_path), t.app_log.schema, t.segment_dict)
    devices = spark.createDataFrame([("m1",), (None,)], "mid string")
    plan = keeper._kept([live.dt.date(2026, 11, 1)], 1, devices).select("mid", "ts")._jdf.queryExecution().optimizedPlan()
    steps = [line for line in plan.toString().splitlines() if "Relation" not in line]  # all but the table itself
    assert any("Aggregate" in line for line in steps) and not any("displays" in line for line in steps)


def test_near_rows_hold_all_that_match(spark):
    rows = spark.range(1_000).selectExpr("if(id = 7, null, string(id)) AS k")
    found = {r.k for r in near(rows, rows.filter("k IS NULL OR k < '3'")).collect()}
    assert {None, "0", "1", "299"} <= found and len(found) < 500
