"""Dimension and change-bookkeeping jobs against their reference SQL."""

import pytest

from tillstream import jobs
from tillstream.plans import dims_sql

from .support import compare, duck

CASES = [
    ("routing_config_current", dims_sql.ROUTING_CONFIG_CURRENT_SQL),
    ("dimension_sink", dims_sql.DIMENSION_SINK_SQL),
    ("sku_dimension_wide", dims_sql.SKU_DIMENSION_WIDE_SQL),
    ("source_table_snapshot", dims_sql.SOURCE_TABLE_SNAPSHOT_SQL),
    ("change_stream_validation", dims_sql.CHANGE_STREAM_VALIDATION_SQL),
    ("change_volume_hourly", dims_sql.CHANGE_VOLUME_HOURLY_SQL),
    ("sku_price_history", dims_sql.SKU_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference(spark, request, dataset, name, sql):
    source = request.getfixturevalue(dataset)
    compare(getattr(jobs, name)(spark, source), duck(source), sql)
