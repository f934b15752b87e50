"""Operators on small hand-built rows, including boundary and odd cases."""

import random
from datetime import date

from pyspark.sql import functions as F

from tillstream.operators.changes import change_delta, distinct_changes, status_transition
from tillstream.operators.lookups import decode, enrich, interval_join
from tillstream.operators.ordered import (
    detect_bounces, first_per_key, flag_returning, latest_per_key, repair_new_flag, running_max_before, visits,
)
from tillstream.operators.records import parse_json
from tillstream.operators.windows import tumble

DAY = 86_400_000
D1 = 1_793_462_400_000  # 2026-11-01 00:00 at UTC+08:00, in epoch ms


def test_repair_new_flag(spark):
    rows = [("a", D1 + 1000, 0, 1, "1"), ("a", D1 + 2000, 0, 2, "1"), ("a", D1 + DAY + 5, 0, 3, "1"),
            ("b", D1 + 1000, 0, 4, "0"), ("b", D1 + 2000, 0, 5, "1"), (None, D1, 0, 6, "1")]
    df = spark.createDataFrame(rows, "mid string, ts bigint, kafka_partition int, kafka_offset bigint, is_new string")
    got = {r.kafka_offset: r.is_new for r in repair_new_flag(df).collect()}
    assert got == {1: "1", 2: "1", 3: "0", 4: "0", 5: "0", 6: "1"}


def test_first_per_key_keeps_whole_first_row(spark):
    rows = [("u", 20, 1, "x"), ("u", 10, 2, "y"), ("u", 10, 1, "z"), ("v", 5, 0, None)]
    df = spark.createDataFrame(rows, "k string, ts bigint, o int, payload string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["ts", "o"]).select("k", "ts", "o", "payload").collect())
    assert got == [("u", 10, 1, "z"), ("v", 5, 0, None)]


def test_flag_returning(spark):
    def login(uid, day_index, ms):
        d = date.fromordinal(date(2026, 11, 1).toordinal() + day_index)
        return (uid, d, D1 + day_index * DAY + ms)
    rows = [login("a", 0, 0), login("a", 6, 0), login("a", 13, 1000), login("b", 0, 0), login("b", 7, 0)]
    df = spark.createDataFrame(rows, "uid string, login_date date, ts bigint")
    got = {(r.uid, r.login_date.day): r.is_returning for r in flag_returning(df, "uid", "login_date", "ts").collect()}
    assert got == {("a", 1): False, ("a", 7): False, ("a", 14): True, ("b", 1): False, ("b", 8): False}


def test_latest_per_key_ties_go_to_later_arrival(spark):
    rows = [("k", 40, 1, "A"), ("k", 41, 2, "B"), ("k", 41, 3, "C"), ("k", 39, 4, "D")]
    df = spark.createDataFrame(rows, "id string, version bigint, seq int, v string")
    assert latest_per_key(df, ["id"], ["version", "seq"]).collect()[0].v == "C"


def _pages(spark, rows):
    return spark.createDataFrame(rows, "mid string, ts bigint, kafka_partition int, kafka_offset bigint, "
                                       "last_page_id string")


def test_detect_bounces_cases(spark):
    rows = [("a", 0, 0, 1, None), ("a", 5000, 0, 2, "home"),
            ("b", 0, 0, 3, None), ("b", 5000, 0, 4, None),
            ("c", 0, 0, 5, None), ("c", 15000, 0, 6, "home"),
            ("d", 0, 0, 7, "home"),
            # next page crosses a slice boundary but is within 15 s: not a bounce
            ("e", 299_990, 0, 8, None), ("e", 300_005, 0, 9, "home")]
    got = sorted(r.kafka_offset for r in detect_bounces(_pages(spark, rows)).collect())
    assert got == [3, 4, 5]


def _brute_next(rows):
    by_mid = {}
    for r in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2], r[3])):
        by_mid.setdefault(r[0], []).append(r)
    return by_mid


def _random_pages(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        mid = rnd.choice(["a", "b", "c", None])
        ts = rnd.randrange(0, 60_000)
        rows.append((mid, ts, rnd.randrange(2), i, None if rnd.random() < 0.4 else "home"))
    return rows


def test_detect_bounces_matches_brute_force_across_slices(spark):
    rows = _random_pages(400, 7)
    want = set()
    for mid, rs in _brute_next(rows).items():
        for i, r in enumerate(rs):
            if r[4] is not None:
                continue
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            if nxt is None or nxt[1] - r[1] >= 15000 or nxt[4] is None:
                want.add(r[3])
    got = {r.kafka_offset for r in detect_bounces(_pages(spark, rows), slice_ms=7_000).collect()}
    assert got == want


def test_visits_match_brute_force_across_slices(spark):
    rows = _random_pages(400, 11)
    want = {}
    for mid, rs in _brute_next(rows).items():
        current = None
        for r in rs:
            if r[4] is None:
                current = r[3]
            want[r[3]] = current
    tagged = visits(_pages(spark, rows), slice_ms=3_000).collect()
    got = {r.kafka_offset: (r._visit.entry_kafka_offset if r._visit else None) for r in tagged}
    assert got == want


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(0, 5000), rnd.randrange(0, 100000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, arrival bigint, v bigint")
    out = running_max_before(df, "v", ["arrival", "id"], F.floor(F.col("arrival") / 250), "m")
    got = {r.id: r.m for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best, want = None, {}
    for r in ordered:
        want[r[0]] = best
        best = r[2] if best is None else max(best, r[2])
    assert got == want


def test_parse_json_marks_non_objects(spark):
    # Values made up for the test: bad syntax, empty, array, scalar, and clean objects.
    vals = ["{bad", "", "[1]", "null", "word", "{}", '{"ts": 5}']
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = {r.value: r.is_record for r in parse_json(df).collect()}
    assert got == {"{bad": False, "": False, "[1]": False, "null": False, "word": False, "{}": True,
                   '{"ts": 5}': True}


def _changes(spark, rows):
    return spark.createDataFrame(rows, "database string, `table` string, type string, ts bigint, xid bigint, "
                                       "commit boolean, data map<string,string>, old map<string,string>, "
                                       "kafka_partition int, kafka_offset bigint")


def test_change_delta_and_copies(spark):
    rows = [("db", "cart_info", "insert", 1, 1, True, {"sku_num": "2"}, None, 0, 1),
            ("db", "cart_info", "update", 2, 2, True, {"sku_num": "5"}, {"sku_num": "2"}, 0, 2),
            ("db", "cart_info", "update", 3, 3, True, {"sku_num": "4"}, {"sku_num": "5"}, 0, 3),
            ("db", "cart_info", "update", 4, 4, True, {"sku_num": "9"}, {"is_checked": "0"}, 0, 4),
            ("db", "cart_info", "update", 2, 2, True, {"sku_num": "5"}, {"sku_num": "2"}, 0, 9)]
    df = distinct_changes(_changes(spark, rows))
    assert df.count() == 4
    got = sorted(r.added for r in change_delta(df, "sku_num", "added").collect())
    assert got == [2, 3]


def test_status_transition_needs_previous_value(spark):
    rows = [("db", "order_info", "update", 1, 1, True, {"order_status": "1003"}, {"order_status": "1001"}, 0, 1),
            ("db", "order_info", "update", 2, 2, True, {"order_status": "1003"}, {"operate_time": "x"}, 0, 2),
            ("db", "order_info", "insert", 3, 3, True, {"order_status": "1003"}, None, 0, 3)]
    got = [r.kafka_offset for r in status_transition(_changes(spark, rows), "order_status", "1003").collect()]
    assert got == [1]


def test_interval_join_bounds_are_inclusive(spark):
    left = spark.createDataFrame([("k", 10_000)], "k string, t bigint")
    right = spark.createDataFrame([("k", t) for t in (7_999, 8_000, 12_000, 12_001)] + [(None, 10_000)],
                                  "rk string, rt bigint")
    got = sorted(r.rt for r in interval_join(left, right, [("k", "rk")], "t", "rt", -2000, 2000).collect())
    assert got == [8_000, 12_000]


def test_decode_drops_and_enrich_keeps_unknown_keys(spark):
    facts = spark.createDataFrame([("1", "x"), ("2", "y"), (None, "z")], "code string, v string")
    dic = spark.createDataFrame([("1", "one")], "dic_code string, dic_name string")
    assert [r.name for r in decode(facts, dic, "code", "name").collect()] == ["one"]
    dim = spark.createDataFrame([("1", "first")], "pk string, label string")
    got = sorted((r.v, r.label) for r in enrich(facts, dim, "code", {"label": "label"}, "pk").collect())
    assert got == [("x", "first"), ("y", None), ("z", None)]


def test_tumble_is_half_open_and_epoch_aligned(spark):
    df = spark.createDataFrame([(9_999,), (10_000,), (19_999,), (-1,)], "ts bigint")
    got = sorted((int(r.stt.timestamp() * 1000), r.n) for r in tumble(df, "ts", [F.count(F.lit(1)).alias("n")]).collect())
    assert got == [(-10_000, 1), (0, 1), (10_000, 2)]


def test_snapshot_merge_in_parts_equals_full_replay(spark, sf001):
    from tillstream.plans import dims
    db = spark.read.parquet(f"{sf001}/db_changes.parquet")
    full = dims.source_table_snapshot(db)
    first, second = db.filter("kafka_offset % 2 = 0"), db.filter("kafka_offset % 2 = 1")
    merged = dims.merge_snapshot(dims.snapshot_state(first), second)
    again = dims.merge_snapshot(merged, first)
    for state in (merged, again):
        view = dims.snapshot_view(state).withColumn("data", F.to_json(F.map_entries("data")))
        want = full.withColumn("data", F.to_json(F.map_entries("data")))
        assert view.exceptAll(want).count() == 0 and want.exceptAll(view).count() == 0


def test_lifecycle_merge_in_parts_equals_full(spark, sf001):
    from tillstream.plans import reports
    db = spark.read.parquet(f"{sf001}/db_changes.parquet")
    full = reports.order_lifecycle(db)
    first, second = db.filter("ts % 3 = 0"), db.filter("ts % 3 <> 0")
    merged = reports.merge_lifecycle(reports.lifecycle_state(first), second)
    view = reports.lifecycle_view(reports.merge_lifecycle(merged, second)).select(full.columns)
    assert view.exceptAll(full).count() == 0 and full.exceptAll(view).count() == 0


def test_time_expressions_do_not_depend_on_session_zone(spark):
    from tillstream.functions.time import business_date, format_date, format_ts, local_text_to_millis
    df = spark.createDataFrame([(D1 - 1,), (D1,), (D1 + 3_723_000,)], "ts bigint")
    out = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(format_ts("ts").alias("t"), format_date("ts").alias("d"),
                         business_date("ts").alias("b"), local_text_to_millis(format_ts("ts")).alias("back")).collect()
        out.append([tuple(r) for r in rows])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out[0] == out[1]
    assert [r[0] for r in out[0]] == ["2026-10-31 23:59:59", "2026-11-01 00:00:00", "2026-11-01 01:02:03"]
    assert [r[3] for r in out[0]] == [D1 - 1000, D1, D1 + 3_723_000]


def test_interval_join_matches_brute_force_on_a_hot_key(spark):
    rnd = random.Random(5)
    left = [(rnd.choice(["hot", "hot", "hot", "x", None]), rnd.randrange(0, 40_000), i) for i in range(300)]
    right = [(rnd.choice(["hot", "hot", "y", "x"]), rnd.randrange(0, 40_000), j) for j in range(300)]
    ldf = spark.createDataFrame(left, "k string, t bigint, i int")
    rdf = spark.createDataFrame(right, "rk string, rt bigint, j int")
    want = {(i, j) for k, t, i in left for rk, rt, j in right if k is not None and k == rk and t - 2000 <= rt <= t + 2000}
    got = {(r.i, r.j) for r in interval_join(ldf, rdf, [("k", "rk")], "t", "rt", -2000, 2000).collect()}
    assert got == want
    semi = {r.i for r in interval_join(ldf, rdf, [("k", "rk")], "t", "rt", 0, 1500, "left_semi").collect()}
    assert semi == {i for k, t, i in left for rk, rt, j in right if k is not None and k == rk and t <= rt <= t + 1500}


def test_price_history_across_slices_matches_brute_force(spark):
    from tillstream.plans import dims
    rnd = random.Random(9)
    rows, want = [], []
    for sku in ("1", "2", None):
        prices = [rnd.choice(["5.00", "5.0", "6.00", None]) for _ in range(40)]
        times = sorted(rnd.sample(range(0, 20 * 86_400), 40))
        for k, (t, p) in enumerate(zip(times, prices)):
            kind = "bootstrap-insert" if k == 0 else "update"
            rows.append(("shop", "sku_info", kind, t, k, True, {"id": sku, "price": p}, None, 100, len(rows)))
        kept, prev = [], object()
        for t, p in zip(times, prices):
            value = None if p is None else float(p)
            if value != prev:
                kept.append((t, value))
            prev = value
        want += [(sku, t, v, kept[i + 1][0] if i + 1 < len(kept) else None) for i, (t, v) in enumerate(kept)]
    df = _changes(spark, rows)
    got = [(r.sku_id, r.valid_from, None if r.price is None else float(r.price), r.valid_to)
           for r in dims.sku_price_history(df, slice_s=86_400).collect()]
    def key(r):
        return (r[0] or "", r[1])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_topic_round_trip_and_upsert_tombstones(spark, tmp_path):
    from tillstream.sources.sinks import as_upsert_records, latest_view, write_topic
    rows = [("1", 10, "a", False), ("1", 12, "b", False), ("2", 5, None, True), ("3", 7, "é ✓", False)]
    df = spark.createDataFrame(rows, "id string, version bigint, v string, deleted boolean")
    path = str(tmp_path / "topic")
    write_topic(df, path)
    back = spark.read.schema(df.schema).json(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    records = {(r.key, r.value) for r in as_upsert_records(df, ["id"], F.col("deleted")).collect()}
    assert ('{"id":"2"}', None) in records and len(records) == 4
    latest = {r.id: r.v for r in latest_view(df, ["id"], ["version"]).collect()}
    assert latest == {"1": "b", "2": None, "3": "é ✓"}


def test_latest_version_stream_holds_then_emits_highest(spark, tmp_path):
    import time as _time
    from tillstream.streaming.versions import latest_version_stream
    # Versions 40 (A), 41 (B), 41 (C), 39 (D) for one key, in that order; one row for another key.
    rows = [("k", 40, "A"), ("k", 41, "B"), ("k", 41, "C"), ("k", 39, "D"), ("m", 1, "only")]
    versions = spark.createDataFrame(rows, "id string, version bigint, v string").withColumn(
        "version", F.timestamp_seconds("version"))
    versions.coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(versions.schema).parquet(str(tmp_path / "in"))
    q = (latest_version_stream(stream, "id", ["version"], hold_ms=1_000).writeStream.format("memory")
         .queryName("held_versions").option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(processingTime="500 milliseconds").start())
    try:
        deadline = _time.time() + 60
        got = {}
        while _time.time() < deadline and len(got) < 2:
            _time.sleep(1)
            got = {r.id: r.v for r in spark.sql("SELECT * FROM held_versions").collect()}
    finally:
        q.stop()
    assert got == {"k": "C", "m": "only"}


def test_object_with_unexpected_field_type_is_a_record(spark):
    # Values made up for the test: a string where a number is declared, and a real error.
    df = spark.createDataFrame([('{"ts": "soon", "common": {"mid": "m1"}}',), ('{"ts": 1',)], "value string")
    got = {r.value: (r.is_record, r.r.common.mid if r.r and r.r.common else None)
           for r in parse_json(df).collect()}
    assert got['{"ts": 1'][0] is False
    assert got['{"ts": "soon", "common": {"mid": "m1"}}'][0] is True


def _change(offset, ts, value, order_status="1001", kind="update"):
    """A made-up change of row 1 of two tables at a topic offset."""
    data = {"id": "1", "v": value, "order_status": order_status}
    return ("shop", "order_info", kind, ts, 7, None, data, {"order_status": "1000"}, 0, offset)


CHANGE_SCHEMA = ("database string, table string, type string, ts long, xid long, commit boolean, "
                 "data map<string,string>, old map<string,string>, kafka_partition int, kafka_offset long")


def test_copy_in_a_later_batch_changes_nothing(spark):
    from tillstream.plans import dims, reports
    first = spark.createDataFrame([_change(1, 5, "A", "1001", "insert"), _change(2, 5, "B", "1002")], CHANGE_SCHEMA)
    copy = spark.createDataFrame([_change(3, 5, "A", "1001", "insert")], CHANGE_SCHEMA)
    merged = dims.merge_snapshot(dims.snapshot_state(first), copy)
    assert [r.data["v"] for r in dims.snapshot_view(merged).collect()] == ["B"]
    view = reports.lifecycle_view(reports.merge_lifecycle(reports.lifecycle_state(first), copy))
    assert [r.final_status for r in view.collect()] == ["1002"]


def test_stores_ignore_copies_and_keep_the_last_write(spark, tmp_path):
    from tillstream.operators.changes import change_digest
    from tillstream.sources.sinks import DimensionStore, SummaryStore
    dim = DimensionStore(str(tmp_path / "dim"))
    for batch, rows in enumerate([[_change(1, 5, "A"), _change(2, 5, "B")], [_change(3, 5, "A")]]):
        changes = spark.createDataFrame(rows, CHANGE_SCHEMA).withColumn("change", change_digest())
        dim.write(changes.selectExpr("'t' sink_table", "data['id'] pk", "*"), batch)
    assert [r.data["v"] for r in dim.read(spark).collect()] == ["B"]
    summary = SummaryStore(str(tmp_path / "sum"), ["k"])
    summary.write(spark.createDataFrame([("a", 1)], "k string, n int"), 5)
    summary.write(spark.createDataFrame([("a", 2)], "k string, n int"), 0)
    assert [r.n for r in summary.read(spark).collect()] == [2]


def test_only_single_json_objects_are_records(spark):
    values = ['{"ts":5}', ' {"ts":5} ', '{"ts":5} xyz', '{"ts":5}{"ts":6}', '{"ts":5},{"ts":6}', "{'ts':5}", '{"ts":NaN}']
    got = {r.value: r.is_record for r in parse_json(spark.createDataFrame([(v,) for v in values], "value string")).collect()}
    assert [got[v] for v in values] == [True, True, False, False, False, False, False]


def test_new_visitor_repair_takes_records_without_time():
    import pandas as pd
    from tillstream.streaming.logs import _repair_device

    class State:
        exists = False

        def update(self, value):
            self.value = value

    rows = pd.DataFrame({"ts": [None, 90_000_000.0, 1.0], "kafka_partition": 0, "kafka_offset": [1, 2, 3], "is_new": "1"})
    out = pd.concat(_repair_device(("d",), iter([rows]), State())).sort_values("kafka_offset")
    assert out["is_new"].tolist() == ["1", "0", "1"]
