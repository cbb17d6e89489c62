"""Campaign picks against picking one host at a time."""

import random

import pytest
from frames import show, sources, view

from hostlens.plans.campaigns import campaign_host_picks, cover


def one_at_a_time(reach, count):
    hosts, picked, reached = {}, [], set()
    for host, viewer in reach:
        hosts.setdefault(host, set()).add(viewer)
    while hosts and len(picked) < count:
        adds, host = max((len(viewers - reached), -h) for h, viewers in hosts.items())
        if not adds:
            break
        picked.append((-host, adds))
        reached |= hosts.pop(-host)
    return picked


@pytest.mark.parametrize("most", [2, 40, 2**16])
def test_picks_are_those_of_one_at_a_time(spark, most):
    some = random.Random(most)
    reach = sorted({(h, some.randrange(60)) for h in range(30) for _ in range(some.choice([1, 4, 4, 15]))})
    rows = spark.createDataFrame(reach, "creator_id long, viewer_id long").cache()
    for count in (5, 100):
        assert cover(rows, count, most) == one_at_a_time(reach, count)


def test_rows_of_the_picks(spark):
    hosts = [{"user_id": h, "live_show_host_activated_at": None if h == 4 else show(0, 0, "2024-01-01")["start_at"]} for h in (1, 2, 3, 4)]
    shows = [show(10 * h, h, "2025-01-05 10:00") for h in (1, 2, 3, 4)]
    watched = {1: [5, 6, 7], 2: [7, 8], 3: [5, 6], 4: [11, 12, 13, 14]}  # host 4 has no activation, host 3 adds nobody
    views = [view(10 * h, v, h, 2.0) for h, viewers in watched.items() for v in viewers] * 2 + [view(20, 9, 2, 0.5), view(20, None, 2, 5.0)]
    picks = campaign_host_picks(sources(spark, live_shows=shows, user_milestones=hosts, show_views=views))
    assert sorted(map(tuple, picks.collect())) == [(1, 1, 3, 3, 3), (2, 2, 2, 1, 4)]
    assert campaign_host_picks(sources(spark)).collect() == []
