"""Reference SQL (DuckDB dialect) for the change-stream fact jobs.

Tables are registered under their own names (``db_changes``, ``base_dic``).
Re-sent copies (equal in every column but ``kafka_offset``) count once.
"""

_CHANGES = """
chg AS (
  SELECT database, "table", type, ts, xid, commit, data, old, kafka_partition, min(kafka_offset) AS kafka_offset
  FROM db_changes GROUP BY database, "table", type, ts, xid, commit, data, old, kafka_partition
)"""

CART_ADD_DETAIL_SQL = f"""WITH {_CHANGES},
carts AS (
  SELECT *, CASE WHEN type = 'insert' THEN TRY_CAST(data['sku_num'] AS BIGINT)
                 ELSE TRY_CAST(data['sku_num'] AS BIGINT) - TRY_CAST(old['sku_num'] AS BIGINT) END AS added
  FROM chg WHERE "table" = 'cart_info' AND type IN ('insert', 'update')
)
SELECT data['id'] AS id, data['user_id'] AS user_id, data['sku_id'] AS sku_id, data['cart_price'] AS cart_price,
  added AS sku_num, data['sku_name'] AS sku_name, data['is_checked'] AS is_checked,
  data['create_time'] AS create_time, data['operate_time'] AS operate_time, data['is_ordered'] AS is_ordered,
  data['order_time'] AS order_time, d.dic_name, data['source_id'] AS source_id, ts
FROM carts JOIN base_dic d ON d.dic_code = carts.data['source_type']
WHERE type = 'insert' OR (map_contains(old, 'sku_num') AND added > 0)"""

COUPON_GET_DETAIL_SQL = f"""WITH {_CHANGES}
SELECT data['id'] AS id, data['coupon_id'] AS coupon_id, data['user_id'] AS user_id,
  data['get_time'] AS get_time, ts
FROM chg WHERE "table" = 'coupon_use' AND type = 'insert'"""

COUPON_ORDER_DETAIL_SQL = f"""WITH {_CHANGES}
SELECT data['id'] AS id, data['coupon_id'] AS coupon_id, data['user_id'] AS user_id,
  data['order_id'] AS order_id, data['using_time'] AS order_time, ts
FROM chg WHERE "table" = 'coupon_use' AND type = 'update' AND data['coupon_status'] = '1402'
  AND old['coupon_status'] IS NOT NULL"""

COUPON_PAY_DETAIL_SQL = f"""WITH {_CHANGES}
SELECT data['id'] AS id, data['coupon_id'] AS coupon_id, data['user_id'] AS user_id,
  data['order_id'] AS order_id, data['used_time'] AS payment_time, ts
FROM chg WHERE "table" = 'coupon_use' AND type = 'update' AND data['used_time'] IS NOT NULL"""

FAVOR_ADD_DETAIL_SQL = f"""WITH {_CHANGES}
SELECT data['id'] AS id, data['user_id'] AS user_id, data['sku_id'] AS sku_id,
  data['create_time'] AS create_time, ts
FROM chg WHERE "table" = 'favor_info' AND type = 'insert'"""

COMMENT_DETAIL_SQL = f"""WITH {_CHANGES}
SELECT data['id'] AS id, data['user_id'] AS user_id, data['sku_id'] AS sku_id, data['order_id'] AS order_id,
  data['create_time'] AS create_time, data['appraise'] AS appraise_code, d.dic_name AS appraise_name, ts
FROM chg JOIN base_dic d ON d.dic_code = chg.data['appraise']
WHERE "table" = 'comment_info' AND type = 'insert'"""

USER_REGISTER_DETAIL_SQL = f"""WITH {_CHANGES}
SELECT data['id'] AS user_id, data['create_time'] AS create_time, ts
FROM chg WHERE "table" = 'user_info' AND type = 'insert'"""

_LINES = """
d AS (SELECT data, ts FROM chg WHERE "table" = 'order_detail' AND type = 'insert'),
o AS (SELECT data, ts, type, old, kafka_partition, kafka_offset FROM chg
      WHERE "table" = 'order_info' AND type IN ('insert', 'update')),
a AS (SELECT data, ts FROM chg WHERE "table" = 'order_detail_activity' AND type = 'insert'),
c AS (SELECT data, ts FROM chg WHERE "table" = 'order_detail_coupon' AND type = 'insert'),
wide AS (
  SELECT d.data['id'] AS id, d.data['order_id'] AS order_id, d.data['sku_id'] AS sku_id,
    d.data['sku_name'] AS sku_name, d.data['order_price'] AS order_price, d.data['sku_num'] AS sku_num,
    d.data['create_time'] AS create_time, dic.dic_name AS source_type, d.data['source_id'] AS source_id,
    d.data['split_total_amount'] AS split_total_amount, d.data['split_activity_amount'] AS split_activity_amount,
    d.data['split_coupon_amount'] AS split_coupon_amount,
    TRY_CAST(TRY_CAST(d.data['order_price'] AS DECIMAL(16,2)) * TRY_CAST(d.data['sku_num'] AS DECIMAL(16,2))
             AS DECIMAL(16,2)) AS split_original_amount,
    d.ts AS od_ts, o.data['order_status'] AS order_status, o.data['user_id'] AS user_id,
    o.data['province_id'] AS province_id, a.data['activity_id'] AS activity_id,
    a.data['activity_rule_id'] AS activity_rule_id, c.data['coupon_id'] AS coupon_id,
    c.data['coupon_use_id'] AS coupon_use_id, o.data['operate_time'] AS operate_time, o.ts AS oi_ts,
    o.type AS type, o.old AS old, o.kafka_partition AS o_partition, o.kafka_offset AS o_offset
  FROM d
  LEFT JOIN a ON a.data['order_detail_id'] = d.data['id'] AND abs(a.ts - d.ts) <= 905
  LEFT JOIN c ON c.data['order_detail_id'] = d.data['id'] AND abs(c.ts - d.ts) <= 905
  JOIN base_dic dic ON dic.dic_code = d.data['source_type']
  JOIN o ON o.data['id'] = d.data['order_id'] AND abs(o.ts - d.ts) <= 905
)"""

_DETAIL = ("id, order_id, sku_id, sku_name, order_price, sku_num, create_time, source_type, source_id, "
           "split_total_amount, split_activity_amount, split_coupon_amount, split_original_amount, od_ts, "
           "order_status, user_id, province_id, activity_id, activity_rule_id, coupon_id, coupon_use_id")

ORDER_PRE_PROCESS_SQL = f"WITH {_CHANGES}, {_LINES} SELECT {_DETAIL}, operate_time, oi_ts, type, old FROM wide"

ORDER_DETAIL_SQL = f"WITH {_CHANGES}, {_LINES} SELECT {_DETAIL} FROM wide WHERE type = 'insert'"

ORDER_CANCEL_DETAIL_SQL = f"""WITH {_CHANGES}, {_LINES}
SELECT {_DETAIL}, operate_time, oi_ts FROM wide
WHERE type = 'update' AND order_status = '1003' AND old['order_status'] IS NOT NULL"""

_LATEST = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY oi_ts DESC, o_partition DESC,
                                              o_offset DESC) AS rn FROM wide) w
  WHERE rn = 1
)"""

ORDER_DETAIL_LATEST_SQL = f"""WITH {_CHANGES}, {_LINES}, {_LATEST}
SELECT {_DETAIL}, operate_time, oi_ts, type FROM latest"""

PAYMENT_SUCCESS_DETAIL_SQL = f"""WITH {_CHANGES}, {_LINES}, {_LATEST},
paid AS (SELECT data, ts, kafka_partition, kafka_offset FROM chg
         WHERE "table" = 'payment_info' AND type = 'update' AND data['payment_status'] = '1602'),
firstpay AS (
  SELECT * FROM (
    SELECT l.id, p.data['payment_type'] AS pay_code, p.data['create_time'] AS pay_time,
      row_number() OVER (PARTITION BY l.id ORDER BY p.ts, p.kafka_partition, p.kafka_offset) AS rn
    FROM latest l JOIN paid p ON p.data['order_id'] = l.order_id AND abs(p.ts - l.od_ts) <= 905) x
  WHERE rn = 1
)
SELECT {', '.join('l.' + c.strip() for c in _DETAIL.split(','))}, l.operate_time, l.oi_ts,
  dic.dic_name AS payment_type, f.pay_time
FROM latest l JOIN firstpay f ON f.id = l.id JOIN base_dic dic ON dic.dic_code = f.pay_code"""

ORDER_REFUND_DETAIL_SQL = f"""WITH {_CHANGES},
r AS (SELECT data, ts FROM chg WHERE "table" = 'order_refund_info' AND type = 'insert'),
o AS (SELECT data, ts FROM chg WHERE "table" = 'order_info' AND type = 'update'
      AND data['order_status'] = '1005' AND old['order_status'] IS NOT NULL)
SELECT r.data['id'] AS id, r.data['user_id'] AS user_id, r.data['order_id'] AS order_id,
  r.data['sku_id'] AS sku_id, o.data['province_id'] AS province_id, r.data['create_time'] AS create_time,
  r.data['refund_type'] AS refund_type_code, t.dic_name AS refund_type_name,
  r.data['refund_reason_type'] AS refund_reason_type_code, rr.dic_name AS refund_reason_type_name,
  r.data['refund_reason_txt'] AS refund_reason_txt, r.data['refund_num'] AS refund_num,
  r.data['refund_amount'] AS refund_amount, r.ts AS ts
FROM r JOIN o ON o.data['id'] = r.data['order_id'] AND abs(o.ts - r.ts) <= 5
JOIN base_dic t ON t.dic_code = r.data['refund_type']
JOIN base_dic rr ON rr.dic_code = r.data['refund_reason_type']"""

REFUND_PAYMENT_SUCCESS_SQL = f"""WITH {_CHANGES},
p AS (SELECT data, ts FROM chg WHERE "table" = 'refund_payment' AND type = 'update'
      AND data['refund_status'] = '0702' AND old['refund_status'] IS NOT NULL),
o AS (SELECT data, ts FROM chg WHERE "table" = 'order_info' AND type = 'update'
      AND data['order_status'] = '1006' AND old['order_status'] IS NOT NULL),
f AS (SELECT data, ts FROM chg WHERE "table" = 'order_refund_info' AND type = 'update'
      AND data['refund_status'] = '0702' AND old['refund_status'] IS NOT NULL)
SELECT p.data['id'] AS id, o.data['user_id'] AS user_id, p.data['order_id'] AS order_id,
  p.data['sku_id'] AS sku_id, o.data['province_id'] AS province_id, p.data['payment_type'] AS payment_type_code,
  dic.dic_name AS payment_type_name, p.data['callback_time'] AS callback_time, f.data['refund_num'] AS refund_num,
  p.data['total_amount'] AS refund_amount, p.ts AS ts
FROM p JOIN o ON o.data['id'] = p.data['order_id'] AND abs(o.ts - p.ts) <= 905
JOIN f ON f.data['order_id'] = p.data['order_id'] AND f.data['sku_id'] = p.data['sku_id'] AND abs(f.ts - p.ts) <= 905
JOIN base_dic dic ON dic.dic_code = p.data['payment_type']"""

USER_FIRST_ORDER_SQL = f"""WITH {_CHANGES}, {_LINES},
od AS (SELECT * FROM wide WHERE type = 'insert' AND user_id IS NOT NULL),
firsts AS (
  SELECT user_id, od_ts, order_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY od_ts, TRY_CAST(order_id AS DECIMAL(38,0)), order_id) AS rn
    FROM od) x WHERE rn = 1
)
SELECT f.user_id, DATE '1970-01-01' + CAST((f.od_ts * 1000 + 28800000) // 86400000 AS INTEGER) AS first_order_date,
  f.order_id AS first_order_id, (SELECT count(DISTINCT order_id) FROM od WHERE od.user_id = f.user_id) AS orders
FROM firsts f"""
