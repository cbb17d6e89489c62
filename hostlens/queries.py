"""Entry points: one function per query, each taking (spark, root).

``root`` is the folder holding the raw tables (``<name>.parquet`` each).
Every function reads the tables it needs through the typed reader, which checks
their files, and returns a lazy DataFrame.  The jobs, the streams and the
propensity score run at once and return what they stored.  Parameters take
their defaults from :data:`hostlens.config.DEFAULTS`; pass ``params`` to
change the domain, month, run date or thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.config import DEFAULTS, Params
from hostlens.plans import (
    activity, affinity, audience, audience_growth, campaigns, first_purchases, incremental, jobs, parts,
    propensity, sales_bridge, segment_history, table_audit,
)
from hostlens.plans import shortlist as sl
from hostlens.sources.tables import Sources, table_path, table_version
from hostlens.streaming import streams


def _shortlist(spark: SparkSession, root: str, params: Params) -> sl.Shortlist:
    return sl.Shortlist(Sources(spark, root), params)


# ------------------------------------------------------------ host shortlist


def live_visits(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).live_visits


def host_segment_snapshot(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_segment_snapshot


def host_viewer_depth(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_viewer_depth


def host_show_recency(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_show_recency


def host_loyalty(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_loyalty


def host_lifetime_sales(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_lifetime_sales


def period_live_visits(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).period_live_visits


def host_period_audience(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_period_audience


def host_period_sales(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_period_sales


def host_period_buyers(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_period_buyers


def host_scorecard(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return _shortlist(spark, root, params).host_scorecard


def hosts_with_repeat_audience(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.hosts_with_repeat_audience(_shortlist(spark, root, params).host_scorecard, params)


def hosts_with_loyal_audience(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.hosts_with_loyal_audience(_shortlist(spark, root, params).host_scorecard, params)


def host_activity_distribution(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.host_activity_distribution(_shortlist(spark, root, params).host_scorecard, params)


def repeat_host_sales_distribution(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.repeat_host_sales_distribution(_shortlist(spark, root, params).host_scorecard, params)


def loyal_host_sales_distribution(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.loyal_host_sales_distribution(_shortlist(spark, root, params).host_scorecard, params)


def live_visits_preview(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.live_visits_preview(_shortlist(spark, root, params).live_visits)


def top_loyal_hosts(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.top_loyal_hosts(_shortlist(spark, root, params).host_loyalty)


def host_activity_buckets(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return sl.host_activity_buckets(Sources(spark, root), params)


# ------------------------------------------------------------ weekly affinity


def weekly_affinity_fact(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return affinity.weekly_affinity_fact(Sources(spark, root), params)


# ------------------------------------------------------------ generation affinity


def monthly_affinity_fact(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return affinity.monthly_affinity_fact(Sources(spark, root), params)


# ------------------------------------------------------------ building blocks


def show_silent_flags(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.show_silent_flags(Sources(spark, root))


def view_engagement_flags(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.view_engagement_flags(Sources(spark, root), params)


def show_period_labels(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.show_period_labels(Sources(spark, root))


def visit_rank_by_time(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.visit_rank_by_time(Sources(spark, root))


def visit_rank_by_week(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.visit_rank_by_week(Sources(spark, root))


def visit_depth_buckets(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.visit_depth_buckets(Sources(spark, root))


def trailing_month_shows(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.trailing_month_shows(Sources(spark, root), params)


def host_segment_at_week_start(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.host_segment_at_period_start(Sources(spark, root), params, "week")


def host_segment_at_month_start(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.host_segment_at_period_start(Sources(spark, root), params, "month")


def viewer_follow_flags(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.viewer_follow_flags(Sources(spark, root))


def show_giveaway_flags(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.show_giveaway_flags(Sources(spark, root))


def viewer_show_orders(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.viewer_show_orders(Sources(spark, root))


def show_sales_rollup(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.show_sales_rollup(Sources(spark, root))


def order_values(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return parts.order_values(Sources(spark, root))


# ------------------------------------------------------------ audience checks


def viewer_count_reconciliation(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience.viewer_count_reconciliation(Sources(spark, root))


def order_attribution_gap(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience.order_attribution_gap(Sources(spark, root))


def viewer_retention_cohorts(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience.viewer_retention_cohorts(Sources(spark, root))


def follower_buyer_summary(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience.follower_buyer_summary(monthly_affinity_fact(spark, root, params))


def approx_host_audience(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience.approx_host_audience(Sources(spark, root), params)


def approx_weekly_engagement_cube(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience.approx_weekly_engagement_cube(weekly_affinity_fact(spark, root, params), params)


def segment_interval_coalescing(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return segment_history.segment_interval_coalescing(Sources(spark, root).user_segments)


def host_activity_retention(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return activity.host_activity_retention(Sources(spark, root).live_shows)


def giveaway_conversion(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    src = Sources(spark, root)
    return activity.giveaway_conversion(src.show_views, src.live_shows, src.show_orders)


def host_segment_transitions(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return segment_history.host_segment_transitions(Sources(spark, root).user_segments)


def host_churn_by_segment(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return activity.host_churn_by_segment(Sources(spark, root), params)


def lapsed_repeat_viewers(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    src = Sources(spark, root)
    return sl.lapsed_repeat_viewers(src, sl.live_visits(src, params), params)


def first_purchase_by_visit(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return first_purchases.first_purchase_by_visit(Sources(spark, root))


def host_audience_history(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience_growth.host_audience_history(Sources(spark, root), params)


def new_viewer_sources(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return audience_growth.new_viewer_sources(Sources(spark, root))


def campaign_host_picks(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return campaigns.campaign_host_picks(Sources(spark, root), params)


def weekly_sales_bridge(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    src = Sources(spark, root)
    return sales_bridge.weekly_sales_bridge(src, affinity.weekly_affinity_fact(src, params))


def repeat_visit_propensity(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return propensity.repeat_visit_propensity(Sources(spark, root), params.month)


# ------------------------------------------------------------ jobs and maintenance


def raw_table_audit(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return table_audit.raw_table_audit(spark, root)


def host_shortlist_job(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return jobs.host_shortlist_job(spark, root, p=params)


def weekly_affinity_job(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return jobs.weekly_affinity_job(spark, root, p=params)


def generation_affinity_job(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return jobs.generation_affinity_job(spark, root, p=params)


def viewer_scorecard_job(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    return jobs.viewer_scorecard_job(spark, root, p=params)


# ------------------------------------------------------------ streams


def _stream_folder(spark: SparkSession, root: str, job: str, table: str) -> str:
    """Where a stream over a stored table keeps its progress; a table whose files
    have changed since is read anew."""
    return f"{incremental.run_folder(spark, job, root)}/{table_version(spark, table_path(root, table))}"


def streaming_show_audience(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    folder = _stream_folder(spark, root, "streaming_show_audience", "show_views")
    views = streams.file_stream(spark, streams.single_file_glob(root, "show_views"), "show_views")
    return streams.show_audience_stream(spark, views, folder)


def streaming_host_weekly_sales(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    folder = _stream_folder(spark, root, "streaming_host_weekly_sales", "show_orders")
    orders = streams.file_stream(spark, streams.single_file_glob(root, "show_orders"), "show_orders")
    return streams.host_weekly_sales_stream(spark, orders, Sources(spark, root).live_shows, folder)


def streaming_loyalty_milestones(spark: SparkSession, root: str, params: Params = DEFAULTS) -> DataFrame:
    folder = _stream_folder(spark, root, "streaming_loyalty_milestones", "show_views")
    views = streams.file_stream(spark, streams.single_file_glob(root, "show_views"), "show_views")
    return streams.loyalty_milestones_stream(spark, views, Sources(spark, root).live_shows, folder)
