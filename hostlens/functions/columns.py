"""Column expressions: flags, buckets, periods and money.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
A test that is NULL (unknown) always falls to the negative label, as the
reporting rules require, so every flag is wrapped in ``coalesce(test, false)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlens.sources.tables import CLICK_COUNTERS

# Default label for a host without a show-host segment in force.
DEFAULT_SEGMENT = "Segment 1: No Sales"

# Labels for the rank of a viewer's visit to a host, for ranks 1, 2-5, 6-20
# and above 20.  Three reports use three spellings of the same four buckets.
DEPTH_LABELS = (
    "new_viewer_to_the_host",
    "viewed_the_2nd_to_5th_show_of_the_host",
    "viewed_the_6th_to_20th_show_of_the_host",
    "viewed_20th_+_show_of_the_host",
)
REPEAT_LABELS = (
    "new_viewer_to_host",
    "viewed_atleast_5_shows_of_theirs",
    "viewed_atleast_5_to_20_shows_of_theirs",
    "viewed_more_than_20_shows_of_their",
)
VIEWER_SEGMENT_LABELS = (
    "new_viewer_to_the_host",
    "viewer_viewed_the_2nd_to_5th_show_of_the_host",
    "viewer_viewed_the_6th_to_20th_show_of_the_host",
    "viewer_viewed_20th_plus_show_of_the_host",
)

# Labels for the number of live shows a host ran in the report month:
# no show at all, only silent shows, 1-5, 6-20 and above 20.  The first one
# starts with a space so that it sorts first.
ACTIVITY_LABELS = (
    " No Shows",
    "Done_Silent_Show_but_No_Live_Show",
    "Done_1_to_5_shows",
    "Done_5_to_20_shows",
    "Done_more_than_20_shows",
)

CENT = Decimal("0.01")
MONEY = "decimal(38,2)"


def _yes_no(test: Column, yes: str = "Yes", no: str = "No") -> Column:
    return F.when(F.coalesce(test, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def silent_test(type_col: Column | str = "type", title_col: Column | str = "title") -> Column:
    """True when the show type is exactly ``silent`` or the title contains
    "silent" in any letter case."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    title = F.col(title_col) if isinstance(title_col, str) else title_col
    return F.coalesce(t == F.lit("silent"), F.lit(False)) | F.coalesce(
        title.ilike("%silent%"), F.lit(False)
    )


def silent_flag(type_col: Column | str = "type", title_col: Column | str = "title") -> Column:
    return _yes_no(silent_test(type_col, title_col))


def engaged_test(engaged_minutes: float = 1.0) -> Column:
    """A view row shows engagement when the viewer is not the host and some
    click counter is positive or enough minutes were watched.  NULL counters
    are no signal, and a NULL viewer or host is never engaged."""
    signal = F.lit(False)
    for c in CLICK_COUNTERS:
        signal = signal | F.coalesce(F.col(c) > 0, F.lit(False))
    signal = signal | F.coalesce(F.col("total_watched_show_minutes") >= engaged_minutes, F.lit(False))
    not_host = F.coalesce(F.col("viewer_id") != F.col("host_id"), F.lit(False))
    return not_host & signal


def engaged_flag(engaged_minutes: float = 1.0) -> Column:
    return _yes_no(engaged_test(engaged_minutes))


def present_flag(col: Column | str, yes: str = "Yes", no: str = "No") -> Column:
    """Turns a matched outer-join key into a Yes/No flag."""
    c = F.col(col) if isinstance(col, str) else col
    return _yes_no(c.isNotNull(), yes, no)


def bucket(rank: Column | str, labels: tuple[str, str, str, str], edges: tuple[int, int, int] = (1, 5, 20)) -> Column:
    """Bins a visit rank at 1, 2-5, 6-20 and above 20; NULL stays NULL."""
    r = F.col(rank) if isinstance(rank, str) else rank
    first, mid, high = edges
    return (
        F.when(r == first, labels[0])
        .when((r > first) & (r <= mid), labels[1])
        .when((r > mid) & (r <= high), labels[2])
        .when(r > high, labels[3])
    )


def activity_bucket(total_shows: Column | str, live_shows: Column | str) -> Column:
    """Bins a host's report-month show counts: no shows, only silent shows,
    1-5, 6-20 or more than 20 live shows."""
    s = F.col(total_shows) if isinstance(total_shows, str) else total_shows
    live = F.col(live_shows) if isinstance(live_shows, str) else live_shows
    return (
        F.when(s.isNull(), ACTIVITY_LABELS[0])
        .when(live == 0, ACTIVITY_LABELS[1])
        .when((live >= 1) & (live <= 5), ACTIVITY_LABELS[2])
        .when((live > 5) & (live <= 20), ACTIVITY_LABELS[3])
        .when(live > 20, ACTIVITY_LABELS[4])
    )


def week_start(ts: Column | str) -> Column:
    """The Sunday on or before the calendar date of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_sub(F.to_date(c), F.dayofweek(c) - 1)


def week_label(ts: Column | str) -> Column:
    """Week start as ``yyyy-MM-dd`` text (dates cast to text in ISO form)."""
    return week_start(ts).cast("string")


def month_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def month_label(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def day_of_week(ts: Column | str) -> Column:
    """0 for Sunday to 6 for Saturday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.dayofweek(c) - 1).cast("int")


def cents_to_money(cents: Column) -> Column:
    """Exact cents-to-dollars scaling; sum the cents first, then scale once."""
    return (cents.cast("decimal(38,0)") * F.lit(CENT)).cast(MONEY)


def money_to_cents(money: Column) -> Column:
    """Whole cents of an exact money amount (NULL as 0), as a long; sums of
    longs stay in compact arithmetic, unlike sums of wide decimals."""
    return (F.coalesce(money, F.lit(0)) * F.lit(100)).cast("long")


def zero(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))
