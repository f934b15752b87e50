"""Change-stream fact jobs against their reference SQL at sf0.01 and on odd rows."""

import pytest

from tillstream import jobs
from tillstream.plans import facts_sql

from .support import compare, duck

CASES = [
    ("cart_add_detail", facts_sql.CART_ADD_DETAIL_SQL),
    ("coupon_get_detail", facts_sql.COUPON_GET_DETAIL_SQL),
    ("coupon_order_detail", facts_sql.COUPON_ORDER_DETAIL_SQL),
    ("coupon_pay_detail", facts_sql.COUPON_PAY_DETAIL_SQL),
    ("favor_add_detail", facts_sql.FAVOR_ADD_DETAIL_SQL),
    ("comment_detail", facts_sql.COMMENT_DETAIL_SQL),
    ("user_register_detail", facts_sql.USER_REGISTER_DETAIL_SQL),
    ("order_pre_process", facts_sql.ORDER_PRE_PROCESS_SQL),
    ("order_detail", facts_sql.ORDER_DETAIL_SQL),
    ("order_cancel_detail", facts_sql.ORDER_CANCEL_DETAIL_SQL),
    ("order_detail_latest", facts_sql.ORDER_DETAIL_LATEST_SQL),
    ("payment_success_detail", facts_sql.PAYMENT_SUCCESS_DETAIL_SQL),
    ("order_refund_detail", facts_sql.ORDER_REFUND_DETAIL_SQL),
    ("refund_payment_success", facts_sql.REFUND_PAYMENT_SUCCESS_SQL),
    ("user_first_order", facts_sql.USER_FIRST_ORDER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference(spark, request, dataset, name, sql):
    source = request.getfixturevalue(dataset)
    compare(getattr(jobs, name)(spark, source), duck(source), sql, exclude=("row_op_ts",))
