"""The whole-warehouse build: sizes agree with the jobs, and a rerun gives the same rows."""

import tempfile

from tillstream import jobs
from tillstream.plans.warehouse import SUMMARY_TABLES, build, read_output


def test_build_sizes_match_jobs_and_rerun_is_stable(spark, data_root_sample):
    root = tempfile.mkdtemp(prefix="tillstream-build-")
    first = {r.table_name: (r.row_count, r.output_path) for r in build(spark, data_root_sample, root).collect()}
    assert len(first) == 32
    for name, (count, _) in first.items():
        assert count == getattr(jobs, name)(spark, data_root_sample).count(), name
    second = {r.table_name: (r.row_count, r.output_path) for r in build(spark, data_root_sample, root).collect()}
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    for name in ("page_log", "traffic_channel_window"):
        assert read_output(spark, root, name).count() == second[name][0]
    for name in ("page_log", "order_detail", "dimension_sink"):
        assert first[name][1] != second[name][1]
        a = spark.read.parquet(first[name][1]).drop("row_op_ts")
        b = read_output(spark, root, name).drop("row_op_ts")
        if "data" in a.columns:
            from pyspark.sql import functions as F
            a, b = (x.withColumn("data", F.to_json(F.map_entries("data"))) for x in (a, b))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert SUMMARY_TABLES["province_order_window"] == "dws_trade_province_order_window"
