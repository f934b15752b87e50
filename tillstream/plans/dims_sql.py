"""Reference SQL (DuckDB dialect) for the dimension and change-bookkeeping jobs."""

_TOPIC = """
topic AS (SELECT * FROM db_changes UNION ALL SELECT * FROM catalog_changes),
topic_chg AS (
  SELECT database, "table", type, ts, xid, commit, data, old, kafka_partition, min(kafka_offset) AS kafka_offset
  FROM topic GROUP BY database, "table", type, ts, xid, commit, data, old, kafka_partition
)"""

_VERSIONS = """
v AS (
  SELECT DISTINCT coalesce(after.source_table, before.source_table) AS source_table, op, ts_ms,
    CASE WHEN op <> 'd' THEN after.sink_table END AS sink_table,
    CASE WHEN op <> 'd' THEN after.sink_columns END AS sink_columns,
    CASE WHEN op <> 'd' THEN after.sink_pk END AS sink_pk,
    CASE WHEN op <> 'd' THEN after.sink_extend END AS sink_extend
  FROM config_changes
),
versions AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY source_table ORDER BY ts_ms, op) AS valid_to FROM v
)"""

ROUTING_CONFIG_CURRENT_SQL = f"""WITH {_VERSIONS}
SELECT source_table, sink_table, sink_columns, coalesce(sink_pk, 'id') AS sink_pk, sink_extend
FROM versions WHERE valid_to IS NULL AND op <> 'd'"""

_DIMS = f"""{_TOPIC}, {_VERSIONS},
routed AS (
  SELECT v.sink_table, c.data[coalesce(v.sink_pk, 'id')] AS pk,
    map_from_entries(list_filter(map_entries(c.data),
      lambda e: list_contains(list_transform(string_split(v.sink_columns, ','), lambda x: trim(x)), e.key))) AS data,
    c.ts, c.kafka_partition, c.kafka_offset
  FROM topic_chg c JOIN versions v ON c."table" = v.source_table AND c.ts * 1000 >= v.ts_ms
    AND (v.valid_to IS NULL OR c.ts * 1000 < v.valid_to)
  WHERE v.op <> 'd' AND v.sink_columns IS NOT NULL
    AND c.type IN ('insert', 'update', 'delete', 'bootstrap-insert')
),
dims AS (
  SELECT sink_table, pk, data FROM (
    SELECT *, row_number() OVER (PARTITION BY sink_table, pk ORDER BY ts DESC, kafka_partition DESC,
                                 kafka_offset DESC) AS rn FROM routed) r
  WHERE rn = 1
)"""

DIMENSION_SINK_SQL = f"WITH {_DIMS} SELECT sink_table, pk, data FROM dims"

_SKU_WIDE = """
sku_wide AS (
  SELECT s.pk AS sku_id, s.data['sku_name'] AS sku_name, s.data['spu_id'] AS spu_id, spu.data['spu_name'] AS spu_name,
    s.data['tm_id'] AS trademark_id, tm.data['tm_name'] AS trademark_name,
    s.data['category3_id'] AS category3_id, c3.data['name'] AS category3_name,
    c3.data['category2_id'] AS category2_id, c2.data['name'] AS category2_name,
    c2.data['category1_id'] AS category1_id, c1.data['name'] AS category1_name
  FROM (SELECT * FROM dims WHERE sink_table = 'dim_sku_info') s
  LEFT JOIN (SELECT * FROM dims WHERE sink_table = 'dim_spu_info') spu ON spu.pk = s.data['spu_id']
  LEFT JOIN (SELECT * FROM dims WHERE sink_table = 'dim_base_trademark') tm ON tm.pk = s.data['tm_id']
  LEFT JOIN (SELECT * FROM dims WHERE sink_table = 'dim_base_category3') c3 ON c3.pk = s.data['category3_id']
  LEFT JOIN (SELECT * FROM dims WHERE sink_table = 'dim_base_category2') c2 ON c2.pk = c3.data['category2_id']
  LEFT JOIN (SELECT * FROM dims WHERE sink_table = 'dim_base_category1') c1 ON c1.pk = c2.data['category1_id']
),
provinces AS (SELECT pk, data['name'] AS province_name FROM dims WHERE sink_table = 'dim_base_province')"""

SKU_DIMENSION_WIDE_SQL = f"WITH {_DIMS}, {_SKU_WIDE} SELECT * FROM sku_wide"

SOURCE_TABLE_SNAPSHOT_SQL = """WITH chg AS (
  SELECT database, "table", type, ts, xid, commit, data, old, kafka_partition, min(kafka_offset) AS kafka_offset
  FROM db_changes GROUP BY database, "table", type, ts, xid, commit, data, old, kafka_partition
)
SELECT "table", id, data FROM (
  SELECT "table", data['id'] AS id, data, type,
    row_number() OVER (PARTITION BY "table", data['id'] ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn
  FROM chg) s
WHERE rn = 1 AND type <> 'delete'"""

CHANGE_STREAM_VALIDATION_SQL = f"""WITH {_TOPIC},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY database, "table", type, ts, xid, commit, data, old, kafka_partition
                               ORDER BY kafka_offset) AS copy_no
  FROM topic
)
SELECT kafka_partition, kafka_offset, "table", type,
  CASE WHEN type IN ('bootstrap-start', 'bootstrap-complete') THEN 'bootstrap_marker' ELSE 'repeat' END AS reason
FROM numbered WHERE type IN ('bootstrap-start', 'bootstrap-complete') OR copy_no > 1"""

CHANGE_VOLUME_HOURLY_SQL = f"""WITH {_TOPIC},
per_change AS (
  SELECT ts, "table", type, count(*) AS copies FROM topic
  GROUP BY database, "table", type, ts, xid, commit, data, old, kafka_partition
)
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS hour, "table", type, count(*) AS changes,
  CAST(sum(copies - 1) AS BIGINT) AS repeats
FROM per_change GROUP BY 1, 2, 3"""

SKU_PRICE_HISTORY_SQL = """WITH chg AS (
  SELECT database, "table", type, ts, xid, commit, data, old, kafka_partition, min(kafka_offset) AS kafka_offset
  FROM catalog_changes WHERE "table" = 'sku_info' AND type IN ('bootstrap-insert', 'insert', 'update')
  GROUP BY database, "table", type, ts, xid, commit, data, old, kafka_partition
),
rows AS (
  SELECT data['id'] AS sku_id, ts, kafka_offset, TRY_CAST(data['price'] AS DECIMAL(16,2)) AS price,
    row_number() OVER (PARTITION BY data['id'] ORDER BY ts, kafka_offset) AS rn,
    lag(TRY_CAST(data['price'] AS DECIMAL(16,2))) OVER (PARTITION BY data['id'] ORDER BY ts, kafka_offset) AS prev
  FROM chg
),
kept AS (SELECT * FROM rows WHERE rn = 1 OR prev IS DISTINCT FROM price)
SELECT sku_id, ts AS valid_from, price, lead(ts) OVER (PARTITION BY sku_id ORDER BY ts, kafka_offset) AS valid_to
FROM kept"""
