"""One entry point per warehouse output, taking ``(spark, source_dir)``.

``source_dir`` holds the raw inputs as ``<name>.parquet``.  Each job reads
only the tables it needs and returns a lazy DataFrame.  No fact or log row is
ever collected; planning the keyword jobs reads the lengths that occur in the
segmentation dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import customers, dims, facts, logs, reports, summaries
from tillstream.sources.tables import Tables


def _repaired(t: Tables) -> DataFrame:
    return logs.repaired_records(logs.records(t.app_log))


def _pages(t: Tables) -> DataFrame:
    return logs.page_rows(_repaired(t))


def _views(t: Tables) -> DataFrame:
    """Page rows with the app's own new-visitor claim, for jobs that don't read the flag."""
    return logs.page_rows(logs.records(t.app_log))


# Behaviour log -----------------------------------------------------------

def log_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every split row: start, page, action, display and error outputs."""
    return logs.log_split(_repaired(Tables(spark, source_dir)))


def page_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page records flattened, with the repaired new-visitor flag."""
    return logs.page_log(_repaired(Tables(spark, source_dir)))


def start_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """App-start records flattened, with the repaired new-visitor flag."""
    return logs.start_log(_repaired(Tables(spark, source_dir)))


def error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records carrying a client error, with device and page context."""
    return logs.error_log(_repaired(Tables(spark, source_dir)))


def action_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per action element of a page record."""
    return logs.action_log(_repaired(Tables(spark, source_dir)))


def display_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per display element of a page record."""
    return logs.display_log(_repaired(Tables(spark, source_dir)))


def log_dirty_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw log rows that are not kept: malformed values and re-sent copies."""
    t = Tables(spark, source_dir)
    return logs.log_dirty_records(t.app_log, logs.records(t.app_log)).select(
        "kafka_partition", "kafka_offset", "reason")


def device_first_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device: first record, first-visit date and record count."""
    return logs.device_first_visit(logs.records(Tables(spark, source_dir).app_log))


def unique_visitor_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each device's first entry page of each business day."""
    recs = logs.records(Tables(spark, source_dir).app_log)
    return logs.repaired_visitors(recs, logs.device_first_visit(recs))


def user_jump_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry pages that bounce."""
    return logs.user_jump_detail(_pages(Tables(spark, source_dir)))


def visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visit: entry page and the pages up to the next entry."""
    return logs.visit_summary(_views(Tables(spark, source_dir)))


def late_page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page records a 10-second window stream with a 2 s watermark would drop."""
    return logs.late_page_records(_views(Tables(spark, source_dir)))


def user_login_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """First login per user and business day, with the returning flag."""
    return logs.user_login_detail(_views(Tables(spark, source_dir)))


def keyword_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the keywords typed on the search page."""
    t = Tables(spark, source_dir)
    return logs.keyword_tokens(_views(t), t.segment_dict)


def display_action_interval_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product actions matched to displays of the same product and device within 2 s."""
    recs = logs.records(Tables(spark, source_dir).app_log)
    return logs.display_action_interval_join(logs.action_log(recs), logs.display_log(recs))


def log_quality_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly arrivals, malformed values, re-sent copies and late records of the log."""
    t = Tables(spark, source_dir)
    recs = logs.records(t.app_log)
    return logs.log_quality_hourly(t.app_log, recs, logs.log_dirty_records(t.app_log, recs))


# Change-stream facts -----------------------------------------------------

def _changelog(t: Tables) -> DataFrame:
    return facts.order_changelog(t.db_changes, t.base_dic)


def cart_add_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """New cart rows and quantity increases, with the source decoded."""
    t = Tables(spark, source_dir)
    return facts.cart_add_detail(t.db_changes, t.base_dic)


def coupon_get_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupons given to users."""
    return facts.coupon_get_detail(Tables(spark, source_dir).db_changes)


def coupon_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupons moving to in use on an order."""
    return facts.coupon_order_detail(Tables(spark, source_dir).db_changes)


def coupon_pay_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupons updated with a used time."""
    return facts.coupon_pay_detail(Tables(spark, source_dir).db_changes)


def favor_add_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Favourites added."""
    return facts.favor_add_detail(Tables(spark, source_dir).db_changes)


def comment_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product reviews with the rating decoded."""
    t = Tables(spark, source_dir)
    return facts.comment_detail(t.db_changes, t.base_dic)


def user_register_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """New user accounts."""
    return facts.user_register_detail(Tables(spark, source_dir).db_changes)


def order_pre_process(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line wide changelog: each line with every order version within 905 s."""
    return facts.order_pre_process(_changelog(Tables(spark, source_dir)))


def order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placed order lines (insert version)."""
    return facts.order_detail(_changelog(Tables(spark, source_dir)))


def order_cancel_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of orders that moved to cancelled."""
    return facts.order_cancel_detail(_changelog(Tables(spark, source_dir)))


def order_detail_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest changelog row per order line."""
    return facts.order_detail_latest(_changelog(Tables(spark, source_dir)))


def payment_success_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid order lines with payment type and pay time."""
    t = Tables(spark, source_dir)
    return facts.payment_success_detail(t.db_changes, _changelog(t), t.base_dic)


def order_refund_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund requests joined to the order's move to refunding."""
    t = Tables(spark, source_dir)
    return facts.order_refund_detail(t.db_changes, t.base_dic)


def refund_payment_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed refund payments matched to the order and the request."""
    t = Tables(spark, source_dir)
    return facts.refund_payment_success(t.db_changes, t.base_dic)


def user_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: first order day, its order and distinct orders."""
    return facts.user_first_order(facts.order_detail(_changelog(Tables(spark, source_dir))))


# Dimensions and change bookkeeping ----------------------------------------

def _dims(t: Tables) -> DataFrame:
    return dims.dimension_sink(dims.change_topic(t.db_changes, t.catalog_changes), t.config_changes)


def routing_config_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The routing config as it stands after all its changes."""
    return dims.routing_config_current(Tables(spark, source_dir).config_changes)


def dimension_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows routed by config, last change per table and key."""
    return _dims(Tables(spark, source_dir))


def sku_dimension_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with product line, brand and category names."""
    return dims.sku_dimension_wide(_dims(Tables(spark, source_dir)))


def source_table_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every business table from its changes."""
    return dims.source_table_snapshot(Tables(spark, source_dir).db_changes)


def change_stream_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows that carry no change: bootstrap markers and re-sent copies."""
    t = Tables(spark, source_dir)
    return dims.change_stream_validation(dims.change_topic(t.db_changes, t.catalog_changes))


def change_volume_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly changes and re-sent copies per table and change type."""
    t = Tables(spark, source_dir)
    return dims.change_volume_hourly(dims.change_topic(t.db_changes, t.catalog_changes))


def sku_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price history per product with validity intervals."""
    return dims.sku_price_history(Tables(spark, source_dir).catalog_changes)


# Window summaries ----------------------------------------------------------

def search_keyword_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword counts per 10-second window."""
    return summaries.search_keyword_window(keyword_tokens(spark, source_dir))


def traffic_channel_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors, visits, views, time and bounces per window and channel keys."""
    recs = logs.records(Tables(spark, source_dir).app_log)
    state = logs.device_first_visit(recs)
    pages = logs.page_rows(logs.repaired_records(recs, state))
    return summaries.traffic_channel_window(logs.pages_with_bounces(pages), logs.repaired_visitors(recs, state))


def home_detail_uv_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily home and product-detail visitors, per window."""
    return summaries.home_detail_uv_window(_views(Tables(spark, source_dir)))


def user_login_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily logged-in and returning users, per window."""
    return summaries.user_login_window(user_login_detail(spark, source_dir))


def user_register_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per window."""
    return summaries.user_register_window(user_register_detail(spark, source_dir))


def cart_add_uu_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily cart users, per window."""
    return summaries.cart_add_uu_window(cart_add_detail(spark, source_dir))


def order_user_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and first-time ordering users, per window."""
    return summaries.order_user_window(order_detail(spark, source_dir))


def payment_user_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and first-time paying users, per window."""
    return summaries.payment_user_window(payment_success_detail(spark, source_dir))


def sku_order_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order amounts per product and window, with names."""
    t = Tables(spark, source_dir)
    return summaries.sku_order_window(facts.order_detail(_changelog(t)), dims.sku_dimension_wide(_dims(t)))


def province_order_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and amount per province and window, with the name."""
    t = Tables(spark, source_dir)
    return summaries.province_order_window(t.db_changes, dims.province_names(_dims(t)))


def trademark_category_refund_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunded orders per brand, category and user, per window."""
    t = Tables(spark, source_dir)
    return summaries.trademark_category_refund_window(facts.order_refund_detail(t.db_changes, t.base_dic),
                                                      dims.sku_dimension_wide(_dims(t)))


# Reports -------------------------------------------------------------------

def daily_traffic_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily devices, new devices, visits, views, time and bounces per channel."""
    pages = _pages(Tables(spark, source_dir))
    return reports.daily_traffic_by_channel(pages, logs.user_jump_detail(pages))


def conversion_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily visitors, product viewers, cart, ordering and paying users."""
    t = Tables(spark, source_dir)
    cl = _changelog(t)
    return reports.conversion_funnel_daily(_views(t), facts.cart_add_detail(t.db_changes, t.base_dic),
                                           facts.order_detail(cl),
                                           facts.payment_success_detail(t.db_changes, cl, t.base_dic))


def province_gmv_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, buyers and amount per province."""
    t = Tables(spark, source_dir)
    return reports.province_gmv_daily(t.db_changes, dims.province_names(_dims(t)))


def sku_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lines, units, amount and buyers per product."""
    t = Tables(spark, source_dir)
    return reports.sku_sales_daily(facts.order_detail(_changelog(t)), dims.sku_dimension_wide(_dims(t)))


def trademark_refund_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunded against ordered units per brand."""
    t = Tables(spark, source_dir)
    return reports.trademark_refund_rate(facts.order_detail(_changelog(t)),
                                         facts.order_refund_detail(t.db_changes, t.base_dic),
                                         dims.sku_dimension_wide(_dims(t)))


def coupon_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coupon: received, put on an order, paid with."""
    db = Tables(spark, source_dir).db_changes
    return reports.coupon_funnel(facts.coupon_get_detail(db), facts.coupon_order_detail(db),
                                 facts.coupon_pay_detail(db))


def register_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day and seventh-day activity by registration day."""
    t = Tables(spark, source_dir)
    return reports.register_retention(facts.user_register_detail(t.db_changes), _views(t))


def page_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily page-to-page navigation counts."""
    return reports.page_transition_counts(_views(Tables(spark, source_dir)))


def page_dwell_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily views and time per page."""
    return reports.page_dwell_daily(_views(Tables(spark, source_dir)))


def top_search_keywords_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most searched words of each day."""
    return reports.top_search_keywords_daily(keyword_tokens(spark, source_dir))


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with its status milestones and final status."""
    return reports.order_lifecycle(Tables(spark, source_dir).db_changes)


def payment_latency_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, paid orders and time to pay."""
    return reports.payment_latency_daily(order_lifecycle(spark, source_dir))


def cancel_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily cancel rate per province."""
    return reports.cancel_rate_daily(order_lifecycle(spark, source_dir))


def cart_to_order_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily cart additions and the share ordered within a day."""
    t = Tables(spark, source_dir)
    return reports.cart_to_order_conversion(facts.cart_add_detail(t.db_changes, t.base_dic),
                                            facts.order_detail(_changelog(t)))


def daily_active_devices_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate daily devices per channel (HyperLogLog++)."""
    return reports.daily_active_devices_approx(_views(Tables(spark, source_dir)))


def order_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose amount is missing or differs from lines plus freight."""
    return reports.order_amount_reconciliation(Tables(spark, source_dir).db_changes)


def refund_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund requests with whether and when the money was paid back."""
    return reports.refund_reconciliation(Tables(spark, source_dir).db_changes)


def user_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and day: views, cart additions, ordered and paid lines."""
    t = Tables(spark, source_dir)
    cl = _changelog(t)
    return reports.user_activity_daily(_views(t), facts.cart_add_detail(t.db_changes, t.base_dic),
                                       facts.order_detail(cl),
                                       facts.payment_success_detail(t.db_changes, cl, t.base_dic))


def refund_reason_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily refunds and amounts per reason."""
    return reports.refund_reason_daily(order_refund_detail(spark, source_dir))


def payment_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily paid orders, lines and amount per payment method."""
    return reports.payment_type_daily(payment_success_detail(spark, source_dir))


def order_detail_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with product, brand, category and province names."""
    t = Tables(spark, source_dir)
    d = _dims(t)
    return reports.order_detail_enriched(facts.order_detail(_changelog(t)), dims.sku_dimension_wide(d),
                                         dims.province_names(d))


def display_click_through_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily exposures per display type and position, and the share acted on."""
    recs = logs.records(Tables(spark, source_dir).app_log)
    return reports.display_click_through_daily(logs.display_log(recs), logs.action_log(recs))


def page_exit_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily views, exits and exit rate per page."""
    return reports.page_exit_rate_daily(_views(Tables(spark, source_dir)))


def refund_latency_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily refund requests, those paid back and time to pay back."""
    return reports.refund_latency_daily(Tables(spark, source_dir).db_changes)


# Customers -------------------------------------------------------------------

def channel_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders and revenue per channel the buyer last used before ordering."""
    t = Tables(spark, source_dir)
    return customers.channel_revenue_daily(reports.order_lifecycle(t.db_changes), _views(t))


def user_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How recently, how often and for how much each user paid, scored 1 to 5."""
    return customers.user_value_scores(order_lifecycle(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every buyer, by the buyers they share with ordered ones."""
    return customers.product_recommendations(order_detail(spark, source_dir))


# Whole-warehouse build -------------------------------------------------------

def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer under the session's checkpoint folder; one row per output."""
    from tillstream.plans.warehouse import build
    from tillstream.session import checkpoint_root
    return build(spark, source_dir, f"{checkpoint_root(spark)}/warehouse").select("table_name", "row_count")
