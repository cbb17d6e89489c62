"""Growth of audiences on small hand-worked tables."""

from frames import show, sources, ts, view

from hostlens.plans.audience_growth import host_audience_history, new_viewer_sources
from hostlens.sources.tables import SCHEMAS
from hostlens.streaming.streams import file_stream, loyalty_milestones_stream


def test_months_without_shows_repeat_the_month_before(spark):
    shows = [show(i, 1, f"2024-12-{i + 1:02}") for i in range(6)] + [show(6, 1, "2025-02-01"), show(7, 2, "2025-03-31 23:59"), show(8, 3, "2025-04-01")]
    hosts = [{"user_id": h, "live_show_host_activated_at": ts("2024-01-01")} for h in (1, 2, 3)]
    views = [view(i, 9, 1) for i in range(6)] + [view(0, 1, 1), view(6, 8, 1), view(6, 8, 1), view(8, 9, 3)]
    got = host_audience_history(sources(spark, live_shows=shows, user_milestones=hosts, show_views=views)).collect()
    assert sorted(map(tuple, got)) == [
        (1, "2024-12", 6, 2, 1, 0), (1, "2025-01", 6, 2, 1, 0), (1, "2025-02", 7, 3, 1, 0), (1, "2025-03", 7, 3, 1, 0), (2, "2025-03", 1, 0, 0, 0),
    ]


def test_viewers_come_from_the_host_watched_last(spark):
    shows = [show(1, 10, "2025-01-01"), show(2, 20, "2025-01-02"), show(3, 30, "2025-01-02"), show(4, 40, "2025-01-03"), show(5, 50, None)]
    shows += [show(10 + i, 40, f"2025-02-{i + 1:02}") for i in range(5)]
    views = [view(i, 7, 0) for i in (1, 2, 3, 4, 5, *range(10, 15))] * 2 + [view(4, 8, 0), view(4, 40, 0), view(1, None, 0)]
    got = {tuple(r) for r in new_viewer_sources(sources(spark, live_shows=shows, show_views=views)).collect()}
    assert got == {(10, None, 1, 0), (20, 10, 1, 0), (30, 10, 1, 0), (40, 20, 1, 1), (40, None, 1, 0)}


def test_late_views_correct_milestones(spark, scratch):
    shows = spark.createDataFrame([tuple(show(i, 1, f"2025-01-{i:02}")[c] for c in SCHEMAS["live_shows"].fieldNames()) for i in range(1, 9)], SCHEMAS["live_shows"])

    def arrive(*ids):
        rows = [tuple(view(i, 7, 1)[c] for c in SCHEMAS["show_views"].fieldNames()) for i in ids]
        spark.createDataFrame(rows, SCHEMAS["show_views"]).write.mode("append").parquet(f"{scratch}/in")
        stream = file_stream(spark, f"{scratch}/in", "show_views", max_files=1)
        return [tuple(r) for r in loyalty_milestones_stream(spark, stream, shows, f"{scratch}/out").collect()]

    assert arrive(2, 3, 4, 5, 6) == []
    assert arrive(8, 8) == [(1, 7, 5, ts("2025-01-08"))]
    assert arrive(7, 1) == [(1, 7, 5, ts("2025-01-06"))]
