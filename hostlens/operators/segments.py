"""Host segment in force for a period: an interval join on the host id.

A host's show-host segment history is a set of rows valid from ``start_date``
to ``end_date`` (open while NULL; ``as_of`` closes it).  Reports compare the
*period* of a show (its week or month) with the periods of the interval
bounds, in one of two ways:

* ``edge="start"`` -- the segment the host had at the start of the period:
  ``period(start_date) < period <= period(end_date)``.  An interval that begins
  and ends inside one period never matches.
* ``edge="end"`` -- the segment at the end of a fixed period:
  ``period(start_date) <= period < period(end_date)``.

Overlapping intervals with different labels all match, giving several rows;
repeated labels collapse.  A key with no match, or a NULL label, gets
:data:`DEFAULT_SEGMENT`.  The join is an equi-join on the host id with a
residual range test, so Spark plans a hash or sort-merge join (or broadcasts
the segment side when its runtime size is small), never a nested loop.  The
result is narrow (keys and label) so that the de-duplication it needs is a
cheap shuffle; callers join it back to their wide rows on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.config import ts_lit
from hostlens.functions.columns import DEFAULT_SEGMENT

SHOW_HOST = "show_host"


def period_start(ts: Column, grain: str) -> Column:
    """First day of the week (Sunday-based) or month of a timestamp."""
    if grain == "week":
        return F.date_sub(F.to_date(ts), F.dayofweek(ts) - 1)
    if grain == "month":
        return F.trunc(F.to_date(ts), "month")
    raise ValueError(f"unknown grain {grain!r}")


def host_segments(segments: DataFrame, grain: str, as_of: str) -> DataFrame:
    """Show-host segment rows with their bounds expressed as period starts."""
    return segments.where(F.col("user_type") == F.lit(SHOW_HOST)).select(
        F.col("id").alias("_seg_host"),
        F.col("user_segment_daily").alias("_seg_label"),
        period_start(F.col("start_date"), grain).alias("_seg_lo"),
        period_start(F.coalesce(F.col("end_date"), ts_lit(as_of)), grain).alias("_seg_hi"),
    )


def segments_in_force(
    keys: DataFrame,
    key_cols: list[str],
    host_col: str,
    period: Column,
    segments: DataFrame,
    grain: str,
    as_of: str,
    edge: str = "start",
) -> DataFrame:
    """One row per distinct (key, host_segment).

    ``keys`` holds the key columns and the host id; ``period`` is the period
    start (a date) of each key row, NULL when unknown (which never matches).
    """
    seg = host_segments(segments, grain, as_of)
    left = keys.select(*key_cols, F.col(host_col).alias("_host"), period.alias("_period"))
    if edge == "start":
        in_force = (F.col("_seg_lo") < F.col("_period")) & (F.col("_period") <= F.col("_seg_hi"))
    elif edge == "end":
        in_force = (F.col("_seg_lo") <= F.col("_period")) & (F.col("_period") < F.col("_seg_hi"))
    else:
        raise ValueError(f"unknown edge {edge!r}")
    joined = left.join(seg, (F.col("_host") == F.col("_seg_host")) & in_force, "left")
    return joined.select(
        *key_cols,
        F.coalesce(F.col("_seg_label"), F.lit(DEFAULT_SEGMENT)).alias("host_segment"),
    ).distinct()
