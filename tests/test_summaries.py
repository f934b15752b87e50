"""Window summaries against their reference SQL."""

import pytest

from tillstream import jobs
from tillstream.plans import summaries_sql

from .support import compare, duck

CASES = [
    ("traffic_channel_window", summaries_sql.TRAFFIC_CHANNEL_WINDOW_SQL),
    ("home_detail_uv_window", summaries_sql.HOME_DETAIL_UV_WINDOW_SQL),
    ("user_login_window", summaries_sql.USER_LOGIN_WINDOW_SQL),
    ("user_register_window", summaries_sql.USER_REGISTER_WINDOW_SQL),
    ("cart_add_uu_window", summaries_sql.CART_ADD_UU_WINDOW_SQL),
    ("order_user_window", summaries_sql.ORDER_USER_WINDOW_SQL),
    ("payment_user_window", summaries_sql.PAYMENT_USER_WINDOW_SQL),
    ("sku_order_window", summaries_sql.SKU_ORDER_WINDOW_SQL),
    ("province_order_window", summaries_sql.PROVINCE_ORDER_WINDOW_SQL),
    ("trademark_category_refund_window", summaries_sql.TRADEMARK_CATEGORY_REFUND_WINDOW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference(spark, request, dataset, name, sql):
    source = request.getfixturevalue(dataset)
    compare(getattr(jobs, name)(spark, source), duck(source), sql)
