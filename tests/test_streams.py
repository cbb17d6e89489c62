"""The running show audience over files that arrive in pieces, with restarts.

Each run of the stream picks up only files it has not committed, and the
report over its output must equal the audience of every row received so far:
a copied row, a late viewer, a pair whose second row is engaged, a host
watching their own show and a NULL viewer all arrive in the second piece.
"""

from decimal import Decimal

from frames import show, ts, view

from hostlens import queries
from hostlens.sources.tables import SCHEMAS
from hostlens.streaming import streams

HOST = 10


def _append(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["show_views"]).write.mode("append").parquet(folder)


def _report(spark, source, out):
    stream = streams.file_stream(spark, source, "show_views", max_files=1)
    df = streams.show_audience_stream(spark, stream, out)
    return sorted((r.show_id, r.viewers, r.engaged_viewers, r.rows_received) for r in df.collect())


def _rows(*views):
    return [tuple(v[f.name] for f in SCHEMAS["show_views"].fields) for v in views]


def test_audience_stream_across_pieces_and_restarts(spark, scratch):
    source, out = f"{scratch}/views", f"{scratch}/audience"
    _append(spark, source, _rows(view(1, 7, HOST, 5.0), view(1, 8, HOST, 0.5), view(2, 7, HOST, 0.2)))
    assert _report(spark, source, out) == [(1, 2, 1, 2), (2, 1, 0, 1)]

    _append(spark, source, _rows(
        view(1, 7, HOST, 5.0),
        view(1, 9, HOST, None, host_follow_clicks=1),
        view(1, 8, HOST, 3.0),
        view(2, HOST, HOST, 9.0),
        view(2, None, HOST, 2.0),
    ))
    final = [(1, 3, 3, 5), (2, 2, 0, 3)]
    assert _report(spark, source, out) == final
    # A restart with nothing new must not count anything twice.
    assert _report(spark, source, out) == final


def test_weekly_sales_stream_counts_each_order_once(spark, scratch):
    shows = spark.createDataFrame(
        [tuple(s[f.name] for f in SCHEMAS["live_shows"].fields)
         for s in [show(1, HOST, "2025-02-03 20:00:00"), show(2, HOST, "2025-02-10 20:00:00")]],
        SCHEMAS["live_shows"],
    )
    source, out = f"{scratch}/orders", f"{scratch}/sales"
    t, late = ts("2025-02-03 20:30:00"), ts("2025-02-25 09:00:00")

    def append(rows):
        spark.createDataFrame(rows, SCHEMAS["show_orders"]).write.mode("append").parquet(source)

    def report():
        stream = streams.file_stream(spark, source, "show_orders", max_files=1)
        df = streams.host_weekly_sales_stream(spark, stream, shows, out)
        return sorted(tuple(r) for r in df.collect())

    append([(1, 1, 7, 2, 0, 500, t), (2, 1, 8, 1, 1, 0, t)])
    assert report() == [(HOST, "2025-02-02", 2, 3, Decimal("5.00"))]
    # A copy of order 1 arrives again, with a late order, one without a show
    # and one with unknown amounts.
    append([(1, 1, 7, 2, 0, 500, t), (3, 1, 9, 4, 0, 1250, late), (4, None, 9, 1, 0, 100, t),
            (5, 2, 7, 1, None, None, t)])
    final = [(HOST, "2025-02-02", 3, 7, Decimal("17.50")), (HOST, "2025-02-09", 1, 1, Decimal("0.00"))]
    assert report() == final
    assert report() == final


def test_order_that_arrives_before_its_show_counts_once_the_show_is_known(spark, scratch):
    source, out, t = f"{scratch}/orders", f"{scratch}/sales", ts("2025-02-03 20:30:00")
    spark.createDataFrame([(1, 1, 7, 2, 0, 500, t)], SCHEMAS["show_orders"]).write.parquet(source)
    known = show(1, HOST, "2025-02-03 20:00:00")
    shows = spark.createDataFrame([tuple(known[f.name] for f in SCHEMAS["live_shows"].fields)], SCHEMAS["live_shows"])
    run = lambda s: streams.host_weekly_sales_stream(spark, streams.file_stream(spark, source, "show_orders"), s, out).collect()
    assert run(shows.limit(0)) == []
    assert [tuple(r) for r in run(shows)] == [(HOST, "2025-02-02", 1, 2, Decimal("5.00"))]


def test_replaced_table_is_read_anew(spark, scratch):
    write = lambda *rows: spark.createDataFrame(_rows(*rows), SCHEMAS["show_views"]).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/show_views.parquet")
    report = lambda: [tuple(r) for r in queries.streaming_show_audience(spark, scratch).collect()]
    write(view(1, 7, HOST, 5.0))
    assert report() == report() == [(1, 1, 1, 1)]
    write(view(1, 7, HOST, 5.0), view(1, 8, HOST, 0.1))
    assert report() == [(1, 2, 1, 2)]
