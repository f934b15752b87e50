"""Reference SQL (DuckDB dialect) for the customer analytics."""

from tillstream.plans import facts_sql, logs_sql, reports_sql

_DAY = "(DATE '1970-01-01' + CAST(({} + 28800) // 86400 AS INTEGER))"

CHANNEL_REVENUE_DAILY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER () AS n FROM ({reports_sql.ORDER_LIFECYCLE_SQL}) l),
p AS (SELECT uid, ts, kafka_partition, kafka_offset, ch FROM ({logs_sql.PAGE_LOG_SQL}) x),
touch AS (
  SELECT o.n, max({{'ts': p.ts, 'p': p.kafka_partition, 'o': p.kafka_offset, 'ch': p.ch}}) AS last
  FROM o JOIN p ON p.uid = o.user_id AND p.ts <= o.created_ts * 1000 GROUP BY o.n
)
SELECT {_DAY.format("created_ts")} AS day, touch.n IS NOT NULL AS attributed, last.ch AS ch, count(*) AS orders,
  count(DISTINCT user_id) AS buyers, CAST(sum(coalesce(order_amount, 0)) AS DECIMAL(38,2)) AS order_amount
FROM o LEFT JOIN touch USING (n) GROUP BY 1, 2, 3"""

USER_VALUE_SCORES_SQL = f"""
WITH u AS (
  SELECT user_id, {_DAY.format("max(paid_ts)")} AS last_paid_date, count(*) AS orders,
    CAST(sum(coalesce(order_amount, 0)) AS DECIMAL(38,2)) AS amount
  FROM ({reports_sql.ORDER_LIFECYCLE_SQL}) l WHERE user_id IS NOT NULL AND paid_ts IS NOT NULL GROUP BY 1
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_paid_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM u"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, sku_id FROM ({facts_sql.ORDER_DETAIL_SQL}) d
  WHERE user_id IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT sku_id, count(*) AS buyers FROM b GROUP BY 1),
pairs AS (SELECT x.sku_id AS s, y.sku_id AS t, count(*) AS common
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.sku_id <> y.sku_id GROUP BY 1, 2 HAVING count(*) >= 2),
c AS (
  SELECT b.user_id, t AS sku_id, max(common / (ns.buyers + nt.buyers - common)) AS score, max(nt.buyers) AS popularity
  FROM b JOIN pairs ON pairs.s = b.sku_id JOIN n ns ON ns.sku_id = s JOIN n nt ON nt.sku_id = t
  WHERE NOT EXISTS (SELECT 1 FROM b own WHERE own.user_id = b.user_id AND own.sku_id = t) GROUP BY 1, 2
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, popularity DESC, sku_id) AS INTEGER)
  AS rank, sku_id, score
FROM c QUALIFY rank <= 10"""
