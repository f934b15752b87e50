"""Reports against their reference SQL."""

import pytest

from tillstream import jobs
from tillstream.plans import reports, reports_sql

from .support import compare, duck

NAMES = ["daily_traffic_by_channel", "conversion_funnel_daily", "province_gmv_daily", "sku_sales_daily",
         "trademark_refund_rate", "coupon_funnel", "register_retention", "page_transition_counts",
         "page_dwell_daily", "order_lifecycle", "payment_latency_daily", "cancel_rate_daily",
         "cart_to_order_conversion", "order_amount_reconciliation", "refund_reconciliation",
         "user_activity_daily", "refund_reason_daily", "payment_type_daily", "order_detail_enriched",
         "display_click_through_daily", "page_exit_rate_daily", "refund_latency_daily"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    compare(getattr(jobs, name)(spark, source), duck(source), getattr(reports_sql, name.upper() + "_SQL"))


def test_estimated_devices_are_close(spark):
    pages = spark.range(200_000).selectExpr("0L AS ts", "IF(id < 10, 'b', 'a') AS ch", "string(id % 60000) AS mid").union(
        spark.sql("SELECT 0L, 'c', '' UNION ALL SELECT 0L, 'd', NULL"))
    got = {r["ch"]: r["devices"] for r in reports.daily_active_devices_approx(pages).collect()}
    assert abs(got.pop("a") / 60_000 - 1) < 0.02 and got == {"b": 10, "c": 1, "d": 0}
