"""Reference SQL (DuckDB dialect) for the behaviour-log jobs.

Each constant states one job's result over tables registered under their
own names (``app_log``, ``segment_dict``); the tests compare the Spark jobs
with them.  Business days are computed with integer arithmetic at +08:00.
"""

# Kept records: JSON objects, first copy of each value text by arrival.
_RECORDS = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS copy_no
  FROM app_log
),
recs AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
    json_extract_string(value, '$.common.mid') AS mid,
    json_extract_string(value, '$.common.uid') AS uid,
    json_extract_string(value, '$.common.ar') AS ar,
    json_extract_string(value, '$.common.ch') AS ch,
    json_extract_string(value, '$.common.vc') AS vc,
    json_extract_string(value, '$.common.os') AS os,
    json_extract_string(value, '$.common.md') AS md,
    json_extract_string(value, '$.common.ba') AS ba,
    json_extract_string(value, '$.common.is_new') AS raw_is_new,
    CAST(json_extract(value, '$.ts') AS BIGINT) AS ts,
    coalesce(json_type(value, '$.start') = 'OBJECT', false) AS has_start,
    coalesce(json_type(value, '$.err') = 'OBJECT', false) AS has_err
  FROM ranked
  WHERE copy_no = 1 AND (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
),
firsts AS (
  SELECT mid, ts AS first_ts, records,
    CASE WHEN raw_is_new = '1' THEN day0 ELSE day0 - 1 END AS first_visit_date
  FROM (
    SELECT mid, ts, raw_is_new,
      DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS day0,
      row_number() OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS rn,
      count(*) OVER (PARTITION BY mid) AS records
    FROM recs) f
  WHERE rn = 1
),
repaired AS (
  SELECT r.*,
    CASE WHEN r.raw_is_new = '1'
          AND DATE '1970-01-01' + CAST((r.ts + 28800000) // 86400000 AS INTEGER) <> f.first_visit_date
         THEN '0' ELSE r.raw_is_new END AS is_new
  FROM recs r LEFT JOIN firsts f ON r.mid IS NOT DISTINCT FROM f.mid
),
pages AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, mid, uid, ar, ch, vc, os, md, ba, is_new,
    json_extract_string(value, '$.page.page_id') AS page_id,
    json_extract_string(value, '$.page.last_page_id') AS last_page_id,
    json_extract_string(value, '$.page.item') AS item,
    json_extract_string(value, '$.page.item_type') AS item_type,
    CAST(json_extract(value, '$.page.during_time') AS BIGINT) AS during_time,
    ts,
    DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS bday
  FROM repaired WHERE NOT has_start
)"""

_PAGE_COLS = ("kafka_partition, kafka_offset, mid, uid, ar, ch, vc, os, md, ba, is_new, page_id, "
              "last_page_id, item, item_type, during_time, ts")

PAGE_LOG_SQL = f"WITH {_RECORDS} SELECT {_PAGE_COLS} FROM pages"

START_LOG_SQL = f"""WITH {_RECORDS}
SELECT kafka_partition, kafka_offset, mid, uid, ar, ch, vc, os, md, ba, is_new,
  json_extract_string(value, '$.start.entry') AS entry,
  CAST(json_extract(value, '$.start.loading_time') AS BIGINT) AS loading_time,
  CAST(json_extract(value, '$.start.open_ad_id') AS BIGINT) AS open_ad_id,
  CAST(json_extract(value, '$.start.open_ad_ms') AS BIGINT) AS open_ad_ms,
  CAST(json_extract(value, '$.start.open_ad_skip_ms') AS BIGINT) AS open_ad_skip_ms,
  ts
FROM repaired WHERE has_start"""

ERROR_LOG_SQL = f"""WITH {_RECORDS}
SELECT kafka_partition, kafka_offset, mid, uid, ch,
  CASE WHEN has_start THEN NULL ELSE json_extract_string(value, '$.page.page_id') END AS page_id,
  has_start AS is_start,
  CAST(json_extract(value, '$.err.error_code') AS BIGINT) AS error_code,
  json_extract_string(value, '$.err.msg') AS msg, ts
FROM repaired WHERE has_err"""

_ELEMENTS = """
elems AS (
  SELECT kafka_partition, kafka_offset, mid, uid, is_new, ts,
    json_extract_string(value, '$.page.page_id') AS page_id,
    json_extract_string(value, '$.page.last_page_id') AS last_page_id,
    json_extract_string(value, '$.page.item') AS page_item,
    CASE WHEN json_type(value, '$.{arr}') = 'ARRAY' THEN json_extract(value, '$.{arr}') END AS arr
  FROM repaired WHERE NOT has_start
),
exploded AS (
  SELECT *, generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS element, unnest(CAST(arr AS JSON[])) AS e
  FROM elems WHERE arr IS NOT NULL
)"""

ACTION_LOG_SQL = f"""WITH {_RECORDS}, {_ELEMENTS.format(arr='actions')}
SELECT kafka_partition, kafka_offset, CAST(element AS INTEGER) AS element, mid, uid, is_new,
  page_id, last_page_id, page_item,
  json_extract_string(e, '$.action_id') AS action_id, json_extract_string(e, '$.item') AS item,
  json_extract_string(e, '$.item_type') AS item_type,
  CAST(json_extract(e, '$.ts') AS BIGINT) AS action_ts, ts
FROM exploded"""

DISPLAY_LOG_SQL = f"""WITH {_RECORDS}, {_ELEMENTS.format(arr='displays')}
SELECT kafka_partition, kafka_offset, CAST(element AS INTEGER) AS element, mid, uid, is_new,
  page_id, last_page_id, page_item,
  json_extract_string(e, '$.display_type') AS display_type, json_extract_string(e, '$.item') AS item,
  json_extract_string(e, '$.item_type') AS item_type,
  CAST(json_extract(e, '$.order') AS BIGINT) AS display_order,
  CAST(json_extract(e, '$.pos_id') AS BIGINT) AS pos_id, ts
FROM exploded"""

LOG_SPLIT_SQL = f"""WITH {_RECORDS},
arrs AS (
  SELECT *,
    CASE WHEN json_type(value, '$.actions') = 'ARRAY' THEN json_array_length(value, '$.actions') ELSE 0 END AS n_actions,
    CASE WHEN json_type(value, '$.displays') = 'ARRAY' THEN json_array_length(value, '$.displays') ELSE 0 END AS n_displays
  FROM repaired
)
SELECT 'start' AS output, kafka_partition, kafka_offset, CAST(NULL AS INTEGER) AS element, mid, is_new, ts
FROM arrs WHERE has_start
UNION ALL
SELECT 'page', kafka_partition, kafka_offset, NULL, mid, is_new, ts FROM arrs WHERE NOT has_start
UNION ALL
SELECT 'error', kafka_partition, kafka_offset, NULL, mid, is_new, ts FROM arrs WHERE has_err
UNION ALL
SELECT 'action', kafka_partition, kafka_offset, CAST(i AS INTEGER), mid, is_new, ts
FROM arrs, range(CAST(n_actions AS BIGINT)) t(i) WHERE NOT has_start
UNION ALL
SELECT 'display', kafka_partition, kafka_offset, CAST(i AS INTEGER), mid, is_new, ts
FROM arrs, range(CAST(n_displays AS BIGINT)) t(i) WHERE NOT has_start"""

LOG_DIRTY_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset,
  CASE WHEN NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) THEN 'malformed'
       ELSE 'repeat' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS copy_no
      FROM app_log) a
WHERE copy_no > 1 OR NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"""

DEVICE_FIRST_VISIT_SQL = f"WITH {_RECORDS} SELECT mid, first_ts, first_visit_date, records FROM firsts"

UNIQUE_VISITOR_DETAIL_SQL = f"""WITH {_RECORDS}
SELECT mid, visit_date, kafka_partition, kafka_offset, uid, ar, ch, vc, os, md, ba, is_new, page_id,
  last_page_id, item, item_type, during_time, ts
FROM (SELECT *, bday AS visit_date,
        row_number() OVER (PARTITION BY mid, bday ORDER BY ts, kafka_partition, kafka_offset) AS rn
      FROM pages WHERE last_page_id IS NULL) u
WHERE rn = 1"""

_NEXT = """
ordered AS (
  SELECT *,
    lead(ts) OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS next_ts,
    lead(last_page_id IS NULL) OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS next_entry
  FROM pages
)"""

USER_JUMP_DETAIL_SQL = f"""WITH {_RECORDS}, {_NEXT}
SELECT {_PAGE_COLS} FROM ordered
WHERE last_page_id IS NULL AND (next_ts IS NULL OR next_ts - ts >= 15000 OR next_entry)"""

VISIT_SUMMARY_SQL = f"""WITH {_RECORDS}, {_NEXT},
tagged AS (
  SELECT *, sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM ordered
)
SELECT mid,
  max(CASE WHEN last_page_id IS NULL THEN ts END) AS start_ts,
  max(CASE WHEN last_page_id IS NULL THEN kafka_partition END) AS entry_kafka_partition,
  max(CASE WHEN last_page_id IS NULL THEN kafka_offset END) AS entry_kafka_offset,
  max(CASE WHEN last_page_id IS NULL THEN page_id END) AS entry_page,
  count(*) AS pages, CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum, max(ts) AS end_ts,
  bool_or(last_page_id IS NULL AND (next_ts IS NULL OR next_ts - ts >= 15000 OR next_entry)) AS is_bounce
FROM tagged WHERE visit_no > 0
GROUP BY mid, visit_no"""

LATE_PAGE_RECORDS_SQL = f"""WITH {_RECORDS},
scan AS (
  SELECT *, max(ts) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark
  FROM pages
)
SELECT kafka_partition, kafka_offset, mid, page_id, ts, make_timestamp(epoch_us(kafka_ts)) AS kafka_ts, watermark
FROM scan WHERE ts - (ts % 10000) + 10000 <= watermark"""

USER_LOGIN_DETAIL_SQL = f"""WITH {_RECORDS},
daily AS (
  SELECT uid, bday AS login_date, kafka_partition, kafka_offset, ts
  FROM (SELECT *, row_number() OVER (PARTITION BY uid, bday ORDER BY ts, kafka_partition, kafka_offset) AS rn
        FROM pages WHERE uid IS NOT NULL AND (last_page_id IS NULL OR last_page_id = 'login')) l
  WHERE rn = 1
),
prev AS (SELECT *, lag(login_date) OVER (PARTITION BY uid ORDER BY login_date) AS previous_login_date FROM daily)
SELECT uid, login_date, kafka_partition, kafka_offset, ts, previous_login_date,
  coalesce(ts - ((previous_login_date - DATE '1970-01-01') * 86400000 - 28800000) > 604800000, false) AS is_returning
FROM prev"""

_ACTION_ROWS = """
act_elems AS (
  SELECT kafka_partition, kafka_offset, mid, ts, json_extract(value, '$.actions') AS arr
  FROM repaired WHERE NOT has_start AND json_type(value, '$.actions') = 'ARRAY'
),
acts AS (
  SELECT kafka_partition, kafka_offset, mid, ts,
    generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS element, unnest(CAST(arr AS JSON[])) AS e
  FROM act_elems
),
disp_elems AS (
  SELECT kafka_partition, kafka_offset, mid, ts, json_extract(value, '$.displays') AS arr
  FROM repaired WHERE NOT has_start AND json_type(value, '$.displays') = 'ARRAY'
),
disps AS (
  SELECT kafka_partition, kafka_offset, mid, ts,
    generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS element, unnest(CAST(arr AS JSON[])) AS e
  FROM disp_elems
)"""

DISPLAY_ACTION_INTERVAL_JOIN_SQL = f"""WITH {_RECORDS}, {_ACTION_ROWS},
a AS (
  SELECT kafka_partition, kafka_offset, element, mid, json_extract_string(e, '$.item') AS item,
    json_extract_string(e, '$.action_id') AS action_id,
    coalesce(CAST(json_extract(e, '$.ts') AS BIGINT), ts) AS action_time
  FROM acts WHERE json_extract_string(e, '$.item_type') = 'sku_id'
),
d AS (
  SELECT kafka_partition, kafka_offset, element, mid, json_extract_string(e, '$.item') AS item,
    json_extract_string(e, '$.display_type') AS display_type, ts AS display_ts
  FROM disps WHERE json_extract_string(e, '$.item_type') = 'sku_id'
)
SELECT a.kafka_partition AS a_partition, a.kafka_offset AS a_offset, CAST(a.element AS INTEGER) AS a_element,
  d.kafka_partition AS d_partition, d.kafka_offset AS d_offset, CAST(d.element AS INTEGER) AS d_element,
  a.mid, a.item, a.action_id, d.display_type, a.action_time, d.display_ts
FROM a JOIN d ON a.mid = d.mid AND a.item = d.item
  AND a.action_time BETWEEN d.display_ts - 2000 AND d.display_ts + 2000"""

LOG_QUALITY_HOURLY_SQL = f"""WITH {_RECORDS},
dirty AS ({LOG_DIRTY_RECORDS_SQL}),
hours AS (
  SELECT make_timestamp((epoch_ms(kafka_ts) // 3600000) * 3600000000) AS hour, 1 AS records, 0 AS malformed,
         0 AS repeats, 0 AS late FROM app_log
  UNION ALL
  SELECT make_timestamp((epoch_ms(a.kafka_ts) // 3600000) * 3600000000), 0,
         CASE WHEN reason = 'malformed' THEN 1 ELSE 0 END, CASE WHEN reason = 'repeat' THEN 1 ELSE 0 END, 0
  FROM dirty JOIN app_log a USING (kafka_partition, kafka_offset)
  UNION ALL
  SELECT make_timestamp((epoch_ms(kafka_ts) // 3600000) * 3600000000), 0, 0, 0,
         CASE WHEN epoch_ms(kafka_ts) - ts > 60000 THEN 1 ELSE 0 END FROM recs
)
SELECT hour, CAST(sum(records) AS BIGINT) AS records, CAST(sum(malformed) AS BIGINT) AS malformed,
  CAST(sum(repeats) AS BIGINT) AS repeats, CAST(sum(late) AS BIGINT) AS late
FROM hours GROUP BY hour"""
