"""Behaviour-log jobs against their reference SQL at sf0.01 and on odd rows."""

import pytest

from tillstream import jobs
from tillstream.plans import logs, logs_sql

from .support import compare, duck

CASES = [
    ("page_log", logs_sql.PAGE_LOG_SQL),
    ("start_log", logs_sql.START_LOG_SQL),
    ("error_log", logs_sql.ERROR_LOG_SQL),
    ("action_log", logs_sql.ACTION_LOG_SQL),
    ("display_log", logs_sql.DISPLAY_LOG_SQL),
    ("log_split", logs_sql.LOG_SPLIT_SQL),
    ("log_dirty_records", logs_sql.LOG_DIRTY_RECORDS_SQL),
    ("device_first_visit", logs_sql.DEVICE_FIRST_VISIT_SQL),
    ("unique_visitor_detail", logs_sql.UNIQUE_VISITOR_DETAIL_SQL),
    ("user_jump_detail", logs_sql.USER_JUMP_DETAIL_SQL),
    ("visit_summary", logs_sql.VISIT_SUMMARY_SQL),
    ("late_page_records", logs_sql.LATE_PAGE_RECORDS_SQL),
    ("user_login_detail", logs_sql.USER_LOGIN_DETAIL_SQL),
    ("display_action_interval_join", logs_sql.DISPLAY_ACTION_INTERVAL_JOIN_SQL),
    ("log_quality_hourly", logs_sql.LOG_QUALITY_HOURLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference(spark, request, dataset, name, sql):
    source = request.getfixturevalue(dataset)
    compare(getattr(jobs, name)(spark, source), duck(source), sql)


def test_late_pages_of_a_log_that_lands_at_once(spark):
    pages = spark.range(5_000).selectExpr(
        "int(id % 3) AS kafka_partition", "id AS kafka_offset", "'m' AS mid", "'home' AS page_id",
        "id * 40 - IF(id % 50 = 0, 30000, 0) AS ts", "timestamp '2026-11-01' AS kafka_ts")
    want, latest = [], None
    for r in sorted(pages.collect(), key=lambda r: (r.kafka_partition, r.kafka_offset)):
        if latest is not None and r.ts - r.ts % 10_000 + 10_000 <= latest - 2_000:
            want.append((r.kafka_partition, r.kafka_offset, latest - 2_000))
        latest = r.ts if latest is None else max(latest, r.ts)
    got = logs.late_page_records(pages).select("kafka_partition", "kafka_offset", "watermark").collect()
    assert want and sorted(map(tuple, got)) == want
