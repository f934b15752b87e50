"""Reference SQL (DuckDB dialect) for the window summaries.

Composed from the detail jobs' reference SQL used as subqueries.  Window
starts are epoch milliseconds rounded down to 10 s, returned as plain UTC
timestamps.
"""

from tillstream.plans import dims_sql, facts_sql, logs_sql


def _stt(ms: str) -> str:
    return f"make_timestamp(({ms} - {ms} % 10000) * 1000)"


def _edt(ms: str) -> str:
    return f"make_timestamp(({ms} - {ms} % 10000 + 10000) * 1000)"


def _local_ms(text: str) -> str:
    return f"(epoch_ms(try_strptime({text}, '%Y-%m-%d %H:%M:%S')) - 28800000)"


def _bday(ms: str) -> str:
    return f"(DATE '1970-01-01' + CAST(({ms} + 28800000) // 86400000 AS INTEGER))"


TRAFFIC_CHANNEL_WINDOW_SQL = f"""
WITH rows AS (
  SELECT vc, ch, ar, is_new, ts, 1 AS pv_ct, coalesce(during_time, 0) AS dur_sum,
    CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END AS sv_ct, 0 AS uv_ct, 0 AS uj_ct
  FROM ({logs_sql.PAGE_LOG_SQL}) p
  UNION ALL
  SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM ({logs_sql.UNIQUE_VISITOR_DETAIL_SQL}) u
  UNION ALL
  SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 0, 1 FROM ({logs_sql.USER_JUMP_DETAIL_SQL}) j
)
SELECT {_stt('ts')} AS stt, {_edt('ts')} AS edt, vc, ch, ar, is_new,
  CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
  CAST(sum(dur_sum) AS BIGINT) AS dur_sum, CAST(sum(uj_ct) AS BIGINT) AS uj_ct
FROM rows GROUP BY 1, 2, vc, ch, ar, is_new"""

HOME_DETAIL_UV_WINDOW_SQL = f"""
WITH firsts AS (
  SELECT * FROM (
    SELECT mid, page_id, ts, row_number() OVER (PARTITION BY mid, page_id, {_bday('ts')}
                                                ORDER BY ts, kafka_partition, kafka_offset) AS rn
    FROM ({logs_sql.PAGE_LOG_SQL}) p WHERE page_id IN ('home', 'good_detail')) x
  WHERE rn = 1
)
SELECT {_stt('ts')} AS stt, {_edt('ts')} AS edt,
  CAST(sum(CASE WHEN page_id = 'home' THEN 1 ELSE 0 END) AS BIGINT) AS home_uv_ct,
  CAST(sum(CASE WHEN page_id = 'good_detail' THEN 1 ELSE 0 END) AS BIGINT) AS good_detail_uv_ct
FROM firsts GROUP BY 1, 2"""

USER_LOGIN_WINDOW_SQL = f"""
SELECT {_stt('ts')} AS stt, {_edt('ts')} AS edt,
  CAST(sum(CASE WHEN is_returning THEN 1 ELSE 0 END) AS BIGINT) AS back_ct, count(*) AS uu_ct
FROM ({logs_sql.USER_LOGIN_DETAIL_SQL}) l GROUP BY 1, 2"""

USER_REGISTER_WINDOW_SQL = f"""
WITH r AS (SELECT {_local_ms('create_time')} AS ms FROM ({facts_sql.USER_REGISTER_DETAIL_SQL}) u)
SELECT {_stt('ms')} AS stt, {_edt('ms')} AS edt, count(*) AS register_ct
FROM r WHERE ms IS NOT NULL GROUP BY 1, 2"""

CART_ADD_UU_WINDOW_SQL = f"""
WITH daily AS (
  SELECT user_id, min(ts * 1000) AS ms FROM ({facts_sql.CART_ADD_DETAIL_SQL}) c
  WHERE user_id IS NOT NULL GROUP BY user_id, {_bday('ts * 1000')}
)
SELECT {_stt('ms')} AS stt, {_edt('ms')} AS edt, count(*) AS cart_add_uu_ct FROM daily GROUP BY 1, 2"""


def _first_time_window(detail_sql: str, ms_expr: str, unique: str, new: str) -> str:
    return f"""
WITH daily AS (
  SELECT user_id, {_bday('ms')} AS day, min(ms) AS ms FROM (
    SELECT user_id, {ms_expr} AS ms FROM ({detail_sql}) d WHERE user_id IS NOT NULL) x
  WHERE ms IS NOT NULL GROUP BY user_id, {_bday('ms')}
),
flagged AS (SELECT *, day = min(day) OVER (PARTITION BY user_id) AS is_first FROM daily)
SELECT {_stt('ms')} AS stt, {_edt('ms')} AS edt, count(*) AS {unique},
  CAST(sum(CASE WHEN is_first THEN 1 ELSE 0 END) AS BIGINT) AS {new}
FROM flagged GROUP BY 1, 2"""


ORDER_USER_WINDOW_SQL = _first_time_window(facts_sql.ORDER_DETAIL_SQL, "od_ts * 1000",
                                           "order_unique_user_count", "order_new_user_count")

PAYMENT_USER_WINDOW_SQL = _first_time_window(facts_sql.PAYMENT_SUCCESS_DETAIL_SQL, _local_ms("pay_time"),
                                             "payment_suc_unique_user_count", "payment_suc_new_user_count")

_SKU_WIDE = f"({dims_sql.SKU_DIMENSION_WIDE_SQL})"

SKU_ORDER_WINDOW_SQL = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY od_ts) AS rn
                 FROM ({facts_sql.ORDER_DETAIL_SQL}) d
                 WHERE user_id IS NOT NULL AND source_type IS NOT NULL) x WHERE rn = 1
),
sums AS (
  SELECT {_stt('od_ts * 1000')} AS stt, {_edt('od_ts * 1000')} AS edt, sku_id,
    CAST(sum(split_original_amount) AS DECIMAL(38,2)) AS original_amount,
    CAST(sum(coalesce(TRY_CAST(split_activity_amount AS DECIMAL(16,2)), 0)) AS DECIMAL(38,2)) AS activity_amount,
    CAST(sum(coalesce(TRY_CAST(split_coupon_amount AS DECIMAL(16,2)), 0)) AS DECIMAL(38,2)) AS coupon_amount,
    CAST(sum(coalesce(TRY_CAST(split_total_amount AS DECIMAL(16,2)), 0)) AS DECIMAL(38,2)) AS order_amount
  FROM lines GROUP BY 1, 2, sku_id
)
SELECT s.stt, s.edt, s.sku_id, w.sku_name, w.spu_id, w.spu_name, w.trademark_id, w.trademark_name,
  w.category3_id, w.category3_name, w.category2_id, w.category2_name, w.category1_id, w.category1_name,
  s.original_amount, s.activity_amount, s.coupon_amount, s.order_amount
FROM sums s LEFT JOIN {_SKU_WIDE} w ON w.sku_id = s.sku_id"""

_PROVINCES = f"""(SELECT pk, data['name'] AS province_name FROM ({dims_sql.DIMENSION_SINK_SQL}) d
  WHERE sink_table = 'dim_base_province')"""

_ORDERS = """(SELECT data['province_id'] AS province_id, ts, data['user_id'] AS user_id,
    TRY_CAST(data['order_amount'] AS DECIMAL(16,2)) AS order_amount FROM (
  SELECT database, "table", type, ts, xid, commit, data, old, kafka_partition, min(kafka_offset) AS kafka_offset
  FROM db_changes WHERE "table" = 'order_info' AND type = 'insert'
  GROUP BY database, "table", type, ts, xid, commit, data, old, kafka_partition) c)"""

PROVINCE_ORDER_WINDOW_SQL = f"""
WITH sums AS (
  SELECT {_stt('ts * 1000')} AS stt, {_edt('ts * 1000')} AS edt, province_id, count(*) AS order_count,
    CAST(sum(coalesce(order_amount, 0)) AS DECIMAL(38,2)) AS order_amount
  FROM {_ORDERS} o GROUP BY 1, 2, province_id
)
SELECT s.stt, s.edt, s.province_id, p.province_name, s.order_count, s.order_amount
FROM sums s LEFT JOIN {_PROVINCES} p ON p.pk = s.province_id"""

TRADEMARK_CATEGORY_REFUND_WINDOW_SQL = f"""
WITH r AS (
  SELECT f.*, w.trademark_id, w.trademark_name, w.category1_id, w.category1_name, w.category2_id,
    w.category2_name, w.category3_id, w.category3_name
  FROM ({facts_sql.ORDER_REFUND_DETAIL_SQL}) f LEFT JOIN {_SKU_WIDE} w ON w.sku_id = f.sku_id
)
SELECT {_stt('ts * 1000')} AS stt, {_edt('ts * 1000')} AS edt, trademark_id, trademark_name, category1_id,
  category1_name, category2_id, category2_name, category3_id, category3_name, user_id,
  count(DISTINCT order_id) AS refund_count
FROM r GROUP BY ALL"""
