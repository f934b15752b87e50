"""Reference SQL (DuckDB dialect) for the reports, composed from the detail SQL."""

from tillstream.plans import dims_sql, facts_sql, logs_sql


def _bday_ms(ms: str) -> str:
    return f"(DATE '1970-01-01' + CAST(({ms} + 28800000) // 86400000 AS INTEGER))"


def _bday_s(s: str) -> str:
    return _bday_ms(f"{s} * 1000")


def _local_day(text: str) -> str:
    return f"CAST(try_strptime({text}, '%Y-%m-%d %H:%M:%S') AS DATE)"


_PAGES = f"({logs_sql.PAGE_LOG_SQL})"
_BOUNCES = f"({logs_sql.USER_JUMP_DETAIL_SQL})"
_CARTS = f"({facts_sql.CART_ADD_DETAIL_SQL})"
_DETAILS = f"({facts_sql.ORDER_DETAIL_SQL})"
_PAYMENTS = f"({facts_sql.PAYMENT_SUCCESS_DETAIL_SQL})"
_REFUNDS = f"({facts_sql.ORDER_REFUND_DETAIL_SQL})"
_SKU_WIDE = f"({dims_sql.SKU_DIMENSION_WIDE_SQL})"
_PROVINCES = f"""(SELECT pk, data['name'] AS province_name FROM ({dims_sql.DIMENSION_SINK_SQL}) d
  WHERE sink_table = 'dim_base_province')"""
_CHANGES = """(SELECT database, "table", type, ts, xid, commit, data, old, kafka_partition,
    min(kafka_offset) AS kafka_offset
  FROM db_changes GROUP BY database, "table", type, ts, xid, commit, data, old, kafka_partition)"""

DAILY_TRAFFIC_BY_CHANNEL_SQL = f"""
WITH p AS (
  SELECT {_bday_ms('ts')} AS visit_date, ch, count(DISTINCT mid) AS visitors,
    count(DISTINCT CASE WHEN is_new = '1' THEN mid END) AS new_visitors,
    CAST(sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sessions, count(*) AS page_views,
    CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum
  FROM {_PAGES} x GROUP BY 1, 2
),
b AS (SELECT {_bday_ms('ts')} AS visit_date, ch, count(*) AS bounces FROM {_BOUNCES} y GROUP BY 1, 2)
SELECT p.*, coalesce(b.bounces, 0) AS bounces
FROM p LEFT JOIN b ON b.visit_date = p.visit_date AND b.ch IS NOT DISTINCT FROM p.ch"""

CONVERSION_FUNNEL_DAILY_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM (
    SELECT {_bday_ms('ts')} AS day, 'visit' AS kind, mid AS who FROM {_PAGES} a
    UNION ALL SELECT {_bday_ms('ts')}, 'detail', mid FROM {_PAGES} b WHERE page_id = 'good_detail'
    UNION ALL SELECT {_bday_s('ts')}, 'cart', user_id FROM {_CARTS} c
    UNION ALL SELECT {_bday_s('od_ts')}, 'order', user_id FROM {_DETAILS} d
    UNION ALL SELECT {_local_day('pay_time')}, 'pay', user_id FROM {_PAYMENTS} e) u
  WHERE who IS NOT NULL AND day IS NOT NULL
)
SELECT day,
  CAST(sum(CASE WHEN kind = 'visit' THEN 1 ELSE 0 END) AS BIGINT) AS visitors,
  CAST(sum(CASE WHEN kind = 'detail' THEN 1 ELSE 0 END) AS BIGINT) AS detail_viewers,
  CAST(sum(CASE WHEN kind = 'cart' THEN 1 ELSE 0 END) AS BIGINT) AS cart_users,
  CAST(sum(CASE WHEN kind = 'order' THEN 1 ELSE 0 END) AS BIGINT) AS order_users,
  CAST(sum(CASE WHEN kind = 'pay' THEN 1 ELSE 0 END) AS BIGINT) AS pay_users
FROM rows GROUP BY day"""

PROVINCE_GMV_DAILY_SQL = f"""
WITH o AS (
  SELECT {_bday_s('ts')} AS day, data['province_id'] AS province_id, data['user_id'] AS user_id,
    data['order_amount'] AS amt
  FROM {_CHANGES} c WHERE "table" = 'order_info' AND type = 'insert'
),
agg AS (
  SELECT day, province_id, count(*) AS orders, count(DISTINCT user_id) AS buyers,
    CAST(sum(coalesce(TRY_CAST(amt AS DECIMAL(16,2)), 0)) AS DECIMAL(38,2)) AS order_amount,
    CAST(sum(CASE WHEN amt IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_amount
  FROM o GROUP BY day, province_id
)
SELECT a.day, a.province_id, p.province_name, a.orders, a.buyers, a.order_amount, a.missing_amount
FROM agg a LEFT JOIN {_PROVINCES} p ON p.pk = a.province_id"""

SKU_SALES_DAILY_SQL = f"""
WITH agg AS (
  SELECT {_bday_s('od_ts')} AS day, sku_id, count(*) AS lines,
    CAST(coalesce(sum(TRY_CAST(sku_num AS BIGINT)), 0) AS BIGINT) AS units,
    CAST(sum(coalesce(TRY_CAST(split_total_amount AS DECIMAL(16,2)), 0)) AS DECIMAL(38,2)) AS order_amount,
    count(DISTINCT user_id) AS buyers
  FROM {_DETAILS} d GROUP BY 1, 2
)
SELECT a.day, a.sku_id, w.sku_name, a.lines, a.units, a.order_amount, a.buyers
FROM agg a LEFT JOIN {_SKU_WIDE} w ON w.sku_id = a.sku_id"""

TRADEMARK_REFUND_RATE_SQL = f"""
WITH rows AS (
  SELECT sku_id, TRY_CAST(sku_num AS BIGINT) AS o, CAST(NULL AS BIGINT) AS r FROM {_DETAILS} d
  UNION ALL SELECT sku_id, NULL, TRY_CAST(refund_num AS BIGINT) FROM {_REFUNDS} f
),
agg AS (
  SELECT w.trademark_id, w.trademark_name, CAST(coalesce(sum(o), 0) AS BIGINT) AS ordered_units,
    CAST(coalesce(sum(r), 0) AS BIGINT) AS refunded_units
  FROM rows LEFT JOIN {_SKU_WIDE} w ON w.sku_id = rows.sku_id GROUP BY 1, 2
)
SELECT *, CASE WHEN ordered_units <> 0 THEN refunded_units / ordered_units END AS refund_rate FROM agg"""

COUPON_FUNNEL_SQL = f"""
WITH rows AS (
  SELECT coupon_id, 'get' AS kind, NULL AS id FROM ({facts_sql.COUPON_GET_DETAIL_SQL}) a
  UNION ALL SELECT coupon_id, 'order', NULL FROM ({facts_sql.COUPON_ORDER_DETAIL_SQL}) b
  UNION ALL SELECT coupon_id, 'pay', id FROM ({facts_sql.COUPON_PAY_DETAIL_SQL}) c
)
SELECT coupon_id, CAST(sum(CASE WHEN kind = 'get' THEN 1 ELSE 0 END) AS BIGINT) AS received,
  CAST(sum(CASE WHEN kind = 'order' THEN 1 ELSE 0 END) AS BIGINT) AS on_order,
  count(DISTINCT CASE WHEN kind = 'pay' THEN id END) AS paid
FROM rows GROUP BY coupon_id"""

REGISTER_RETENTION_SQL = f"""
WITH u AS (SELECT user_id, {_local_day('create_time')} AS register_date
           FROM ({facts_sql.USER_REGISTER_DETAIL_SQL}) r),
act AS (SELECT DISTINCT uid, {_bday_ms('ts')} AS day FROM {_PAGES} p WHERE uid IS NOT NULL)
SELECT register_date, count(*) AS registered,
  CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM act WHERE act.uid = u.user_id AND act.day = u.register_date + 1)
           THEN 1 ELSE 0 END) AS BIGINT) AS active_day1,
  CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM act WHERE act.uid = u.user_id AND act.day = u.register_date + 7)
           THEN 1 ELSE 0 END) AS BIGINT) AS active_day7
FROM u GROUP BY register_date"""

PAGE_TRANSITION_COUNTS_SQL = f"""
SELECT {_bday_ms('ts')} AS day, last_page_id, page_id, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM {_PAGES} p GROUP BY 1, 2, 3"""

PAGE_DWELL_DAILY_SQL = f"""
SELECT {_bday_ms('ts')} AS day, page_id, count(*) AS page_views, count(DISTINCT mid) AS devices,
  CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum, CAST(avg(during_time) AS DOUBLE) AS avg_during_time
FROM {_PAGES} p GROUP BY 1, 2"""

ORDER_LIFECYCLE_SQL = f"""
WITH c AS (SELECT * FROM {_CHANGES} x WHERE "table" = 'order_info'),
mv AS (
  SELECT data['id'] AS id,
    min(CASE WHEN type = 'update' AND data['order_status'] = '1002' AND old['order_status'] IS NOT NULL THEN ts END) AS paid_ts,
    min(CASE WHEN type = 'update' AND data['order_status'] = '1003' AND old['order_status'] IS NOT NULL THEN ts END) AS cancelled_ts,
    min(CASE WHEN type = 'update' AND data['order_status'] = '1004' AND old['order_status'] IS NOT NULL THEN ts END) AS finished_ts,
    min(CASE WHEN type = 'update' AND data['order_status'] = '1005' AND old['order_status'] IS NOT NULL THEN ts END) AS refunding_ts,
    min(CASE WHEN type = 'update' AND data['order_status'] = '1006' AND old['order_status'] IS NOT NULL THEN ts END) AS refunded_ts,
    arg_max(data['order_status'], kafka_partition * 1000000000000 + kafka_offset) AS final_status
  FROM c GROUP BY 1
)
SELECT i.data['id'] AS order_id, i.data['user_id'] AS user_id, i.data['province_id'] AS province_id,
  TRY_CAST(i.data['order_amount'] AS DECIMAL(16,2)) AS order_amount, i.ts AS created_ts,
  mv.paid_ts, mv.cancelled_ts, mv.finished_ts, mv.refunding_ts, mv.refunded_ts, mv.final_status
FROM c i LEFT JOIN mv ON mv.id = i.data['id'] WHERE i.type = 'insert'"""

PAYMENT_LATENCY_DAILY_SQL = f"""
SELECT {_bday_s('created_ts')} AS day, count(*) AS orders, count(paid_ts) AS paid_orders,
  CAST(avg(paid_ts - created_ts) AS DOUBLE) AS avg_seconds_to_pay, max(paid_ts - created_ts) AS max_seconds_to_pay
FROM ({ORDER_LIFECYCLE_SQL}) l GROUP BY 1"""

CANCEL_RATE_DAILY_SQL = f"""
SELECT {_bday_s('created_ts')} AS day, province_id, count(*) AS orders, count(cancelled_ts) AS cancelled,
  count(cancelled_ts) / count(*) AS cancel_rate
FROM ({ORDER_LIFECYCLE_SQL}) l GROUP BY 1, 2"""

CART_TO_ORDER_CONVERSION_SQL = f"""
WITH c AS (SELECT * FROM {_CARTS} x),
d AS (SELECT * FROM {_DETAILS} y)
SELECT {_bday_s('ts')} AS day, count(*) AS cart_adds,
  CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.user_id = c.user_id AND d.sku_id = c.sku_id
                             AND d.od_ts BETWEEN c.ts AND c.ts + 86400) THEN 1 ELSE 0 END) AS BIGINT) AS converted,
  CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.user_id = c.user_id AND d.sku_id = c.sku_id
                             AND d.od_ts BETWEEN c.ts AND c.ts + 86400) THEN 1 ELSE 0 END) AS DOUBLE)
    / count(*) AS rate
FROM c GROUP BY 1"""

ORDER_AMOUNT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT data['id'] AS order_id, TRY_CAST(data['order_amount'] AS DECIMAL(16,2)) AS order_amount,
             coalesce(TRY_CAST(data['feight_fee'] AS DECIMAL(16,2)), 0) AS fee
           FROM {_CHANGES} a WHERE "table" = 'order_info' AND type = 'insert'),
l AS (SELECT data['order_id'] AS oid, sum(coalesce(TRY_CAST(data['split_total_amount'] AS DECIMAL(16,2)), 0)) AS s,
        count(*) AS n
      FROM {_CHANGES} b WHERE "table" = 'order_detail' AND type = 'insert' GROUP BY 1),
j AS (SELECT o.order_id, o.order_amount, CAST(coalesce(l.s, 0) + o.fee AS DECIMAL(38,2)) AS expected_amount,
        CAST(coalesce(l.n, 0) AS BIGINT) AS detail_lines
      FROM o LEFT JOIN l ON l.oid = o.order_id)
SELECT * FROM j WHERE order_amount IS NULL OR order_amount <> expected_amount"""

REFUND_RECONCILIATION_SQL = f"""
WITH r AS (SELECT data['id'] AS refund_id, data['order_id'] AS order_id, data['sku_id'] AS sku_id,
             TRY_CAST(data['refund_amount'] AS DECIMAL(16,2)) AS requested_amount
           FROM {_CHANGES} a WHERE "table" = 'order_refund_info' AND type = 'insert'),
p AS (SELECT data['order_id'] AS o, data['sku_id'] AS s,
        CAST(sum(TRY_CAST(data['total_amount'] AS DECIMAL(16,2))) AS DECIMAL(38,2)) AS paid_amount,
        min(ts) AS paid_ts
      FROM {_CHANGES} b WHERE "table" = 'refund_payment' AND type = 'update' AND data['refund_status'] = '0702'
        AND old['refund_status'] IS NOT NULL GROUP BY 1, 2)
SELECT r.refund_id, r.order_id, r.sku_id, r.requested_amount, p.paid_amount, p.paid_ts,
  CASE WHEN p.o IS NOT NULL THEN 'paid' ELSE 'open' END AS status
FROM r LEFT JOIN p ON p.o = r.order_id AND p.s = r.sku_id"""

USER_ACTIVITY_DAILY_SQL = f"""
WITH rows AS (
  SELECT uid AS user_id, {_bday_ms('ts')} AS day, 'pv' AS kind FROM {_PAGES} a
  UNION ALL SELECT user_id, {_bday_s('ts')}, 'cart' FROM {_CARTS} b
  UNION ALL SELECT user_id, {_bday_s('od_ts')}, 'order' FROM {_DETAILS} c
  UNION ALL SELECT user_id, {_local_day('pay_time')}, 'pay' FROM {_PAYMENTS} d
)
SELECT user_id, day, CAST(sum(CASE WHEN kind = 'pv' THEN 1 ELSE 0 END) AS BIGINT) AS page_views,
  CAST(sum(CASE WHEN kind = 'cart' THEN 1 ELSE 0 END) AS BIGINT) AS cart_adds,
  CAST(sum(CASE WHEN kind = 'order' THEN 1 ELSE 0 END) AS BIGINT) AS order_lines,
  CAST(sum(CASE WHEN kind = 'pay' THEN 1 ELSE 0 END) AS BIGINT) AS paid_lines
FROM rows WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2"""

REFUND_REASON_DAILY_SQL = f"""
SELECT {_bday_s('ts')} AS day, refund_reason_type_code, refund_reason_type_name, count(*) AS refunds,
  CAST(sum(coalesce(TRY_CAST(refund_amount AS DECIMAL(16,2)), 0)) AS DECIMAL(38,2)) AS refund_amount
FROM {_REFUNDS} r GROUP BY 1, 2, 3"""

PAYMENT_TYPE_DAILY_SQL = f"""
SELECT {_local_day('pay_time')} AS day, payment_type, count(DISTINCT order_id) AS orders, count(*) AS lines,
  CAST(sum(coalesce(TRY_CAST(split_total_amount AS DECIMAL(16,2)), 0)) AS DECIMAL(38,2)) AS amount
FROM {_PAYMENTS} p WHERE {_local_day('pay_time')} IS NOT NULL GROUP BY 1, 2"""

ORDER_DETAIL_ENRICHED_SQL = f"""
SELECT d.id, d.order_id, d.user_id, d.sku_id, d.province_id, d.od_ts,
  TRY_CAST(d.split_total_amount AS DECIMAL(16,2)) AS split_total_amount, w.spu_name, w.trademark_name,
  w.category1_name, w.category2_name, w.category3_name, p.province_name
FROM {_DETAILS} d LEFT JOIN {_SKU_WIDE} w ON w.sku_id = d.sku_id LEFT JOIN {_PROVINCES} p ON p.pk = d.province_id"""

DISPLAY_CLICK_THROUGH_DAILY_SQL = f"""
WITH d AS (SELECT * FROM ({logs_sql.DISPLAY_LOG_SQL}) x WHERE item_type = 'sku_id'),
a AS (SELECT mid, item, coalesce(action_ts, ts) AS t FROM ({logs_sql.ACTION_LOG_SQL}) y WHERE item_type = 'sku_id'),
flagged AS (
  SELECT d.*, EXISTS (SELECT 1 FROM a WHERE a.mid = d.mid AND a.item = d.item
                      AND a.t BETWEEN d.ts AND d.ts + 60000) AS hit
  FROM d
)
SELECT {_bday_ms('ts')} AS day, display_type, pos_id, count(*) AS exposures,
  CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
  CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS click_rate
FROM flagged GROUP BY 1, 2, 3"""

PAGE_EXIT_RATE_DAILY_SQL = f"""
WITH p AS (
  SELECT *,
    sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END) OVER w AS visit_no,
    lead(last_page_id IS NULL, 1, true) OVER w AS next_is_entry_or_none
  FROM ({logs_sql.PAGE_LOG_SQL}) x
  WINDOW w AS (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT {_bday_ms('ts')} AS day, page_id, count(*) AS page_views,
  CAST(sum(CASE WHEN visit_no > 0 AND next_is_entry_or_none THEN 1 ELSE 0 END) AS BIGINT) AS exits,
  CAST(sum(CASE WHEN visit_no > 0 AND next_is_entry_or_none THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS exit_rate
FROM p GROUP BY 1, 2"""

REFUND_LATENCY_DAILY_SQL = f"""
WITH r AS (SELECT data['order_id'] AS order_id, data['sku_id'] AS sku_id, ts AS requested_ts
           FROM {_CHANGES} a WHERE "table" = 'order_refund_info' AND type = 'insert'),
p AS (SELECT data['order_id'] AS o, data['sku_id'] AS s, min(ts) AS paid_ts
      FROM {_CHANGES} b WHERE "table" = 'refund_payment' AND type = 'update' AND data['refund_status'] = '0702'
        AND old['refund_status'] IS NOT NULL GROUP BY 1, 2)
SELECT {_bday_s('requested_ts')} AS day, count(*) AS requests, count(paid_ts) AS paid,
  CAST(avg(paid_ts - requested_ts) AS DOUBLE) AS avg_seconds_to_refund,
  max(paid_ts - requested_ts) AS max_seconds_to_refund
FROM r LEFT JOIN p ON p.o = r.order_id AND p.s = r.sku_id GROUP BY 1"""
