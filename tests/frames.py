"""Small hand-built tables for rule tests."""

from __future__ import annotations

import datetime as dt

from hostlens.sources.tables import CLICK_COUNTERS, SCHEMAS, Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def view(show_id, viewer_id, host_id, minutes=None, **clicks):
    row = {"show_id": show_id, "viewer_id": viewer_id, "host_id": host_id, "total_watched_show_minutes": minutes}
    for c in CLICK_COUNTERS:
        row[c] = clicks.get(c)
    return row


def sources(spark, **tables) -> Sources:
    """A bundle where every table not given is empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        ordered = [tuple(r.get(f.name) for f in schema.fields) if isinstance(r, dict) else r for r in rows]
        frames[name] = spark.createDataFrame(ordered, schema)
    return Sources(spark, None, **frames)


def show(show_id, creator_id, start, domain="us", title="Show", type_="live"):
    return {"show_id": show_id, "creator_id": creator_id, "start_at": ts(start) if start else None,
            "origin_domain": domain, "title": title, "type": type_}
