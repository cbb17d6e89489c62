"""Show-viewer rows and the visit rank of a viewer with a host.

A viewer's n-th visit to a host is a ``rank()`` over the viewer-host pair
ordered by show start (or start week): equal keys tie and leave gaps, so three
shows in a first week all rank 1 and the next week's show ranks 4.  NULL keys
sort last.

The window is partitioned by (viewer, host), so one partition holds at most
the shows of one host that one viewer saw; the heaviest host spreads over all
its viewers.  The exchange feeding the window is shared with the follower join
on the same pair when that join comes right before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.columns import engaged_test


def rank_visits(df: DataFrame, order: Column | str, name: str = "no_of_shows_viewed") -> DataFrame:
    """Adds the rank of each row within its (viewer_id, creator_id) pair."""
    key = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy("viewer_id", "creator_id").orderBy(key.asc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def of_shows(rows: DataFrame, shows: DataFrame) -> DataFrame:
    """The rows (views or orders) of the given shows.

    Applied before anything is aggregated, so that a report on one month does
    not shuffle the rows of all others."""
    return rows.join(shows.select("show_id"), "show_id", "left_semi")


def view_engagement(views: DataFrame, engaged_minutes: float = 1.0, shows: DataFrame | None = None) -> DataFrame:
    """One row per (show_id, viewer_id) of the view rows, with two flags:
    ``_any_engaged`` (some row engaged) and ``_any_idle`` (some row not).

    A pair whose rows differ in engagement yields both flags; exact copies
    collapse.  The aggregate runs map-side first, and its output is hash
    partitioned on (show_id, viewer_id), ready for the order attribution join.

    With ``shows``, each of them that has no view row at all gets one row, with a
    NULL viewer and NULL flags.  The same pass over the views finds them: every
    view row also marks its show as viewed, which comes down to one mark per show
    and task before the shuffle.
    """
    keys = ["show_id", "viewer_id"]
    rows = views.select(*keys, engaged_test(engaged_minutes).alias("_eng"))
    flags = [F.max("_eng").alias("_any_engaged"), (~F.min("_eng")).alias("_any_idle")]
    if shows is None:
        return rows.groupBy(*keys).agg(*flags)
    nobody, no_flag = F.lit(None).cast("bigint").alias("viewer_id"), F.lit(None).cast("boolean").alias("_eng")
    both = F.array(F.struct("viewer_id", "_eng", F.lit(False).alias("_viewed")), F.struct(nobody, no_flag, F.lit(True).alias("_viewed")))
    marked = rows.select("show_id", F.inline(both)).unionByName(shows.select("show_id", nobody, no_flag, F.lit(False).alias("_viewed")))
    found = marked.groupBy(*keys).agg(*flags, F.max("_viewed").alias("_viewed"))
    return found.where(F.col("_any_engaged").isNotNull() | ~F.col("_viewed")).drop("_viewed")


def explode_engagement(df: DataFrame) -> DataFrame:
    """Turns the two engagement flags into one row per engagement label.

    Rows without view data (empty shows) carry NULL flags and become a single
    ``No`` row.
    """
    labels = F.array_compact(
        F.array(
            F.when(F.col("_any_engaged"), F.lit("Yes")),
            F.when(F.coalesce(F.col("_any_idle"), F.lit(True)), F.lit("No")),
        )
    )
    return df.withColumn("is_engaged_viewer", F.explode(labels)).drop("_any_engaged", "_any_idle")
