"""Show-host segment history: merging overlapping or touching intervals.

Segment rows of one host and label often overlap or follow each other
without a gap.  Merging them gives the host's disjoint periods in each
segment.  This is the gaps-and-islands pattern on a window per (host, label):
sorted by start, an interval opens a new island when it starts after every
earlier interval has ended; a running count of openings numbers the islands,
which are then collapsed.  One window partition holds one host's rows of one
label, so it stays small however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.segments import SHOW_HOST

# Stands for "no end yet" while comparing bounds.
_OPEN_END = "9999-12-31 00:00:00"


def segment_interval_coalescing(segments: DataFrame) -> DataFrame:
    """One row per merged interval of each (host, label); a NULL end means
    the interval is still open."""
    open_end = F.lit(_OPEN_END).cast("timestamp_ntz")
    rows = segments.where(
        (F.col("user_type") == F.lit(SHOW_HOST)) & F.col("user_segment_daily").isNotNull()
    ).select("id", "user_segment_daily", "start_date", F.coalesce("end_date", open_end).alias("_end"))
    key = ["id", "user_segment_daily"]
    ordered = Window.partitionBy(*key).orderBy("start_date", "_end")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.max("_end").over(earlier)
    flagged = rows.withColumn("_opens", F.when(opens.isNull() | (F.col("start_date") > opens), 1).otherwise(0))
    numbered = flagged.withColumn(
        "_island", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = numbered.groupBy(*key, "_island").agg(
        F.min("start_date").alias("start_date"), F.max("_end").alias("_end")
    )
    return merged.select(
        *key, "start_date", F.when(F.col("_end") != open_end, F.col("_end")).alias("end_date")
    )


def host_segment_transitions(segments: DataFrame) -> DataFrame:
    """Per month, hosts who moved from one segment to another.

    A move goes from each of a host's merged intervals with the latest earlier start
    to the interval that starts in the month; intervals that end before they start
    are left out.  A host's intervals are first reduced to one row per start, so the
    one before a row holds all that it follows."""
    valid = segments.where("end_date is null or end_date >= start_date")
    starts = segment_interval_coalescing(valid).groupBy("id", "start_date").agg(F.collect_set("user_segment_daily").alias("labels"))
    before = F.lag("labels").over(Window.partitionBy("id").orderBy("start_date"))
    moves = starts.withColumn("before", before).select("id", "start_date", "labels", F.explode("before").alias("from_segment"))
    moves = moves.select("id", F.date_format("start_date", "yyyy-MM").alias("month"), "from_segment", F.explode("labels").alias("to_segment"))
    return moves.where("from_segment <> to_segment").groupBy("month", "from_segment", "to_segment").agg(F.count_distinct("id").alias("moved_hosts"))
