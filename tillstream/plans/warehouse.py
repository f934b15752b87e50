"""Build the whole warehouse in one run: dimensions, then details, then
summaries, every output written, and a report of each output's size.

Shared intermediate layers (the repaired log records, the order-line
changelog, the dimension table) are written once and read back, which cuts
the lineage: later layers read files, not a re-run of the plan, and a lost
executor only re-computes from the last written layer.  Each run writes to
its own folder under the given root; earlier runs are never touched, so a
rerun over the same input yields the same rows next to the old ones.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans import dims, facts, logs, summaries
from tillstream.sources.sinks import SummaryStore, write_table
from tillstream.sources.tables import Tables

DETAIL_OUTPUTS = [
    "page_log", "start_log", "error_log", "action_log", "display_log", "unique_visitor_detail",
    "user_jump_detail", "cart_add_detail", "order_pre_process", "order_detail", "order_cancel_detail",
    "payment_success_detail", "order_refund_detail", "refund_payment_success", "coupon_get_detail",
    "coupon_order_detail", "coupon_pay_detail", "favor_add_detail", "comment_detail", "user_register_detail",
]

SUMMARY_KEYS = {
    "search_keyword_window": ["stt", "keyword"],
    "traffic_channel_window": ["stt", "vc", "ch", "ar", "is_new"],
    "home_detail_uv_window": ["stt"],
    "user_login_window": ["stt"],
    "user_register_window": ["stt"],
    "cart_add_uu_window": ["stt"],
    "order_user_window": ["stt"],
    "payment_user_window": ["stt"],
    "sku_order_window": ["stt", "sku_id"],
    "province_order_window": ["stt", "province_id"],
    "trademark_category_refund_window": ["stt", "trademark_id", "category3_id", "user_id"],
}


# Summary tables whose stored name differs from the job name.
SUMMARY_TABLES = {"province_order_window": "dws_trade_province_order_window"}


def in_parallel(tasks: dict, workers: int) -> dict:
    """Run independent Spark actions as concurrent jobs; results by name."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def build(spark: SparkSession, source_dir: str, output_root: str, parallel_jobs: int = 4) -> DataFrame:
    """Run every layer over ``source_dir``, writing under ``output_root``; return sizes."""
    run = f"{output_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    t = Tables(spark, source_dir)
    read = spark.read.parquet
    written: dict[str, str] = {}

    # Dimensions first: facts and summaries look them up.
    written["dimension_sink"] = write_table(
        dims.dimension_sink(dims.change_topic(t.db_changes, t.catalog_changes), t.config_changes),
        f"{run}/dimension_sink")
    dim = read(written["dimension_sink"])
    sku_wide = dims.sku_dimension_wide(dim)
    provinces = dims.province_names(dim)

    # Quarantine, then the repaired records as a shared stage.
    recs = logs.records(t.app_log)
    write_table(logs.log_dirty_records(t.app_log, recs), f"{run}/quarantine/log_dirty_records")
    write_table(dims.change_stream_validation(dims.change_topic(t.db_changes, t.catalog_changes)),
                f"{run}/quarantine/change_stream_validation")
    repaired = read(write_table(logs.repaired_records(recs), f"{run}/stage/records"))
    pages = read(write_table(logs.page_rows(repaired), f"{run}/stage/pages"))
    write_table(logs.late_page_records(pages), f"{run}/side/late_page_records")
    changelog = read(write_table(facts.order_changelog(t.db_changes, t.base_dic), f"{run}/stage/order_changelog"))

    details = {
        "page_log": pages.select(*logs.PAGE_LOG_COLUMNS),
        "start_log": logs.start_log(repaired),
        "error_log": logs.error_log(repaired),
        "action_log": logs.action_log(repaired),
        "display_log": logs.display_log(repaired),
        "unique_visitor_detail": logs.unique_visitor_detail(pages),
        "user_jump_detail": logs.user_jump_detail(pages),
        "cart_add_detail": facts.cart_add_detail(t.db_changes, t.base_dic),
        "order_pre_process": facts.order_pre_process(changelog),
        "order_detail": facts.order_detail(changelog),
        "order_cancel_detail": facts.order_cancel_detail(changelog),
        "payment_success_detail": facts.payment_success_detail(t.db_changes, changelog, t.base_dic),
        "order_refund_detail": facts.order_refund_detail(t.db_changes, t.base_dic),
        "refund_payment_success": facts.refund_payment_success(t.db_changes, t.base_dic),
        "coupon_get_detail": facts.coupon_get_detail(t.db_changes),
        "coupon_order_detail": facts.coupon_order_detail(t.db_changes),
        "coupon_pay_detail": facts.coupon_pay_detail(t.db_changes),
        "favor_add_detail": facts.favor_add_detail(t.db_changes),
        "comment_detail": facts.comment_detail(t.db_changes, t.base_dic),
        "user_register_detail": facts.user_register_detail(t.db_changes),
    }
    written.update(in_parallel(
        {name: (lambda n=name: write_table(details[n], f"{run}/{n}")) for name in DETAIL_OUTPUTS}, parallel_jobs))
    d = {name: read(path) for name, path in written.items()}

    tokens = logs.keyword_tokens(d["page_log"], t.segment_dict)
    logins = logs.user_login_detail(d["page_log"])
    summary_frames = {
        "search_keyword_window": summaries.search_keyword_window(tokens),
        "traffic_channel_window": summaries.traffic_channel_window(
            logs.pages_with_bounces(d["page_log"]), d["unique_visitor_detail"]),
        "home_detail_uv_window": summaries.home_detail_uv_window(d["page_log"]),
        "user_login_window": summaries.user_login_window(logins),
        "user_register_window": summaries.user_register_window(d["user_register_detail"]),
        "cart_add_uu_window": summaries.cart_add_uu_window(d["cart_add_detail"]),
        "order_user_window": summaries.order_user_window(d["order_detail"]),
        "payment_user_window": summaries.payment_user_window(d["payment_success_detail"]),
        "sku_order_window": summaries.sku_order_window(d["order_detail"], sku_wide),
        "province_order_window": summaries.province_order_window(t.db_changes, provinces),
        "trademark_category_refund_window": summaries.trademark_category_refund_window(
            d["order_refund_detail"], sku_wide),
    }
    stores = {name: SummaryStore(f"{run}/summary/{SUMMARY_TABLES.get(name, name)}", SUMMARY_KEYS[name])
              for name in summary_frames}
    in_parallel({name: (lambda n=name: stores[n].write(summary_frames[n], 0)) for name in stores}, parallel_jobs)

    counts = {name: (lambda p=path: read(p).count()) for name, path in written.items()}
    counts.update({name: (lambda st=store: st.read(spark).count()) for name, store in stores.items()})
    sized = in_parallel(counts, parallel_jobs)
    paths = written | {name: store.path for name, store in stores.items()}
    outputs = spark.createDataFrame([(name, sized[name], paths[name]) for name in counts],
                                    "table_name string, row_count bigint, output_path string")
    outputs.withColumn("built_at", F.current_timestamp()).write.mode("append").parquet(_catalog(output_root))
    return outputs


def _catalog(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/outputs"


def read_output(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """An output by name, as the newest complete build under ``output_root`` left it."""
    listed = spark.read.parquet(_catalog(output_root)).filter(F.col("table_name") == name)
    newest = listed.orderBy(F.desc("built_at")).first()
    if newest is None:
        raise KeyError(f"no build has written {name}")
    path = newest["output_path"]
    return SummaryStore(path, SUMMARY_KEYS[name]).read(spark) if name in SUMMARY_KEYS else spark.read.parquet(path)
