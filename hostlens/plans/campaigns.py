"""Hosts for a campaign, chosen so that together they reach the most viewers."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params
from hostlens.plans.shortlist import live_visits
from hostlens.session import ensure_checkpoint_dir
from hostlens.sources.tables import Sources

MOST_GROUPS = 2**16  # groups of viewers brought together to choose from
MOST_HOSTS = 1000  # weighed against each other at once


def cover(reach: DataFrame, count: int, most: int = MOST_GROUPS) -> list[tuple[int, int]]:
    """Up to ``count`` hosts with the viewers that each adds to those before, from one
    row per host and viewer; ties go to the smaller id.

    What a host adds only ever falls as others are picked.  So after one count of all
    hosts, the best few can be picked from for as long as one of them adds more than
    the best of the rest did.  For these few it is enough to know how many viewers each
    combination of them reaches: fewer than 2^n for n hosts, and no more than they add
    together, so ``most`` bounds these rows on any data.  Each count gives a pick at
    least, and usually many."""
    picked: list[tuple[int, int]] = []
    while len(picked) < count:
        reached = reach.where(F.col("creator_id").isin([host for host, _ in picked])).select("viewer_id").distinct()
        left = reach.join(reached, "viewer_id", "left_anti") if picked else reach
        best = left.groupBy("creator_id").agg(F.count("*").alias("adds")).orderBy(F.desc("adds"), "creator_id").limit(MOST_HOSTS + 1).collect()
        if not best:
            break
        few = sum(total <= most for total in accumulate(r.adds for r in best[:MOST_HOSTS]))
        few = max(few, most.bit_length() - 1)
        rest = max(((r.adds, -r.creator_id) for r in best[few:]), default=(0, 0))
        adds = {r.creator_id: r.adds for r in best[:few]}
        groups = left.where(F.col("creator_id").isin(list(adds))).groupBy("viewer_id").agg(F.sort_array(F.collect_list("creator_id")).alias("hosts"))
        groups = [(set(r.hosts), r["count"]) for r in groups.groupBy("hosts").count().collect()]
        while adds and len(picked) < count:
            host = max(adds, key=lambda h: (adds[h], -h))
            if not adds[host] or (adds[host], -host) < rest:
                break
            picked.append((host, adds.pop(host)))
            for others, viewers in groups:
                if host in others:
                    for other in others & adds.keys():
                        adds[other] -= viewers
            groups = [group for group in groups if host not in group[0]]
    return picked


def campaign_host_picks(src: Sources, p: Params = DEFAULTS, count: int = 100) -> DataFrame:
    """The picks in order: each host's engaged viewers (``audience``), those whom no
    earlier pick reaches, and all reached so far."""
    ensure_checkpoint_dir(src.spark)
    reach = live_visits(src, p).where("is_engaged_viewer = 'Yes'").select("creator_id", "viewer_id").distinct().checkpoint()
    rows, total = [], 0
    for host, adds in cover(reach, count):
        total += adds
        rows.append((len(rows) + 1, host, adds, total))
    picks = src.spark.createDataFrame(rows, "pick int, creator_id bigint, added_viewers bigint, reached_viewers bigint")
    audience = reach.where(F.col("creator_id").isin([r[1] for r in rows])).groupBy("creator_id").agg(F.count("*").alias("audience"))
    return picks.join(audience, "creator_id").select("pick", "creator_id", "audience", "added_viewers", "reached_viewers")
