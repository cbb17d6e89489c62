"""The four reporting jobs, end to end, with their tables stored.

Each job reads its raw inputs with their declared types (a drifted file is
rejected before any work starts), builds its derived tables in dependency
order and stores each one whole, replacing the previous run's table.  Later
steps read the *stored* tables, so each step's plan stays short, an executor
lost late in the job never forces a recompute from the raw tables, and a run
that stops half way and is started again ends with the same tables as one
clean run.  Reports are stored as tables too.

Tables live below ``<store root>/<job>/<source tag>``; the store root
defaults to a folder below the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.config import DEFAULTS, Params
from hostlens.plans import generation, shortlist, viewer_scorecard, weekly
from hostlens.plans.affinity import affinity_fact
from hostlens.plans.incremental import run_folder
from hostlens.sources.store import TableStore
from hostlens.sources.tables import Sources

SHORTLIST_INPUTS = [
    "live_shows", "show_stats", "show_views", "show_orders", "auctions",
    "user_segments", "user_milestones", "user_names",
]
WEEKLY_INPUTS = ["live_shows", "show_stats", "show_views", "show_orders", "giveaways", "host_follows", "user_segments"]
GENERATION_INPUTS = WEEKLY_INPUTS + ["user_generations"]
VIEWER_INPUTS = ["live_shows", "show_stats", "show_views", "show_orders", "user_milestones", "user_generations", "user_names"]

SHORTLIST_TABLES = [
    "live_visits", "host_segment_snapshot", "host_viewer_depth", "host_show_recency", "host_loyalty",
    "host_lifetime_sales", "period_live_visits", "host_period_audience", "host_period_sales",
    "host_period_buyers", "host_scorecard",
]


def _checked_sources(spark: SparkSession, root: str, names: list[str]) -> Sources:
    src = Sources(spark, root)
    for name in names:
        getattr(src, name)
    return src


def host_shortlist_job(
    spark: SparkSession, root: str, store_root: str | None = None, p: Params = DEFAULTS
) -> DataFrame:
    """Builds and stores the eleven shortlist tables, stores the four
    shortlist reports and returns the stored scorecard."""
    src = _checked_sources(spark, root, SHORTLIST_INPUTS)
    store = TableStore(spark, run_folder(spark, "host_shortlist_job", root, store_root))
    plan = shortlist.Shortlist(src, p)
    for name in SHORTLIST_TABLES:
        plan.pin(name, store.replace(getattr(plan, name), name))
    card = plan.host_scorecard
    store.replace(shortlist.hosts_with_repeat_audience(card, p), "hosts_with_repeat_audience")
    store.replace(shortlist.hosts_with_loyal_audience(card, p), "hosts_with_loyal_audience")
    store.replace(shortlist.host_activity_distribution(card, p), "host_activity_distribution")
    store.replace(shortlist.loyal_host_sales_distribution(card, p), "loyal_host_sales_distribution")
    return card


def weekly_affinity_job(
    spark: SparkSession, root: str, store_root: str | None = None, p: Params = DEFAULTS
) -> DataFrame:
    """Builds and stores the weekly fact (laid out by week, so the reports'
    week filter prunes folders), stores the three weekly reports computed
    from the stored fact and returns the stored fact."""
    src = _checked_sources(spark, root, WEEKLY_INPUTS)
    store = TableStore(spark, run_folder(spark, "weekly_affinity_job", root, store_root))
    fact = store.replace(affinity_fact(src, p, "week"), "weekly_affinity_fact", partition_by=["show_start_week"])
    store.replace(weekly.weekly_viewer_buckets(fact, p), "weekly_viewer_buckets")
    store.replace(weekly.weekly_engagement_cube(fact, p), "weekly_engagement_cube")
    store.replace(weekly.weekly_segment_cube(fact, p), "weekly_segment_cube")
    return fact


def generation_affinity_job(
    spark: SparkSession, root: str, store_root: str | None = None, p: Params = DEFAULTS
) -> DataFrame:
    """Builds and stores the monthly fact, the monthly pair depth and the
    generation fact, stores the four generation reports computed from the
    stored generation fact and returns it."""
    src = _checked_sources(spark, root, GENERATION_INPUTS)
    store = TableStore(spark, run_folder(spark, "generation_affinity_job", root, store_root))
    monthly = store.replace(affinity_fact(src, p, "month"), "monthly_affinity_fact", partition_by=["show_start_month"])
    store.replace(generation.monthly_pair_depth(monthly), "monthly_pair_depth")
    # Stored first, so that Spark knows from its files whether it is small enough to send to the fact's rows.
    hosts = store.replace(generation.host_generations(src.user_generations, src.live_shows), "host_generations")
    gen = store.replace(
        generation.generation_affinity_fact(monthly.join(hosts, "creator_id", "left").select(*monthly.columns, "host_generation"), src.user_generations),
        "generation_affinity_fact",
        partition_by=["show_start_month"],
    )
    store.replace(generation.host_generation_cube(gen, p), "host_generation_cube")
    store.replace(generation.generation_pair_cube(gen, p), "generation_pair_cube")
    store.replace(generation.generation_depth_cube(gen, p), "generation_depth_cube")
    store.replace(generation.generation_viewer_segment_cube(gen, p), "generation_viewer_segment_cube")
    return gen


def viewer_scorecard_job(
    spark: SparkSession, root: str, store_root: str | None = None, p: Params = DEFAULTS
) -> DataFrame:
    """Builds and stores each viewer's hosts, then the viewer scorecard with names,
    generations and sales, and returns the stored scorecard."""
    src = _checked_sources(spark, root, VIEWER_INPUTS)
    store = TableStore(spark, run_folder(spark, "viewer_scorecard_job", root, store_root))
    viewers = store.replace(viewer_scorecard.viewer_hosts(shortlist.live_visits(src, p)), "viewer_hosts")
    return store.replace(viewer_scorecard.viewer_scorecard(src, viewers), "viewer_scorecard")
