"""Repeat-visit propensity: will a viewer come back to a host next month?

For every (host, viewer) pair active in the score month this returns a score
in [0, 1] for the pair viewing one of the host's shows in the next calendar
month.  Only information before the end of the score month is used:

* features are built per (host, viewer, month) from the views of shows that
  started in that month or earlier, orders created before the month ended and
  follows of quarters that had begun;
* a logistic regression (Spark ML, trained where the data lives) learns from
  every earlier month, where the label -- a view of the host in the following
  month -- is already known;
* the fitted model scores the score month's pairs.

Cumulative features come from a window per (host, viewer) over months, so one
partition holds one pair's months.  The scaler, the regression and the scores all
read these features, so they are stored once.  Nothing is collected to the driver
except the model's coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.config import ts_lit
from hostlens.functions.columns import engaged_test, zero
from hostlens.operators.orders import distinct_orders
from hostlens.sources.store import stored
from hostlens.sources.tables import Sources

FEATURES = [
    "log_visits", "log_engaged", "log_minutes", "log_cum_visits", "active_months",
    "months_known", "active_last_month", "log_host_shows", "follows", "log_orders",
]


def _month(col) -> F.Column:
    return F.trunc(F.to_date(col), "month")


def pair_months(src: Sources, cutoff: dt.date) -> DataFrame:
    """Per (host, viewer, month) activity and history up to that month."""
    end = ts_lit(cutoff)
    shows = src.live_shows.where(F.col("start_at").isNotNull() & (F.col("start_at") < end)).select(
        "show_id", "creator_id", _month("start_at").alias("month")
    )
    views = src.show_views.where(F.col("viewer_id").isNotNull()).select(
        "show_id", "viewer_id", engaged_test().alias("_eng"), F.col("total_watched_show_minutes").alias("_min")
    )
    active = (
        views.join(shows, "show_id", "inner")
        .where(F.col("viewer_id") != F.col("creator_id"))
        .groupBy("creator_id", "viewer_id", "month")
        .agg(
            F.count_distinct("show_id").alias("visits"),
            F.count(F.when(F.col("_eng"), F.lit(1))).alias("engaged"),
            F.sum(zero("_min")).alias("minutes"),
        )
    )
    host_shows = shows.groupBy("creator_id", "month").agg(F.count(F.lit(1)).alias("host_shows"))
    orders = (
        distinct_orders(src.show_orders.where(F.col("created_at") < end))
        .join(shows, "show_id", "inner")
        .groupBy("creator_id", F.col("buyer_id").alias("viewer_id"), "month")
        .agg(F.count("order_id").alias("orders"))
    )
    follows = (
        src.host_follows.where(F.col("follower_id").isNotNull())
        .groupBy(F.col("host_id").alias("creator_id"), F.col("follower_id").alias("viewer_id"))
        .agg(F.min("follow_quarter").alias("_first_follow"))
    )
    pair = Window.partitionBy("creator_id", "viewer_id").orderBy("month")
    upto = pair.rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        active.join(host_shows, ["creator_id", "month"], "left")
        .join(orders, ["creator_id", "viewer_id", "month"], "left")
        .join(follows, ["creator_id", "viewer_id"], "left")
        .withColumn("_prev", F.lag("month").over(pair))
        .withColumn("_next", F.lead("month").over(pair))
        .withColumn("cum_visits", F.sum("visits").over(upto))
        .withColumn("active_months", F.count(F.lit(1)).over(upto).cast("double"))
        .withColumn("_first", F.min("month").over(upto))
    )
    return rows.select(
        "creator_id", "viewer_id", "month",
        F.log1p("visits").alias("log_visits"),
        F.log1p("engaged").alias("log_engaged"),
        F.log1p("minutes").alias("log_minutes"),
        F.log1p("cum_visits").alias("log_cum_visits"),
        "active_months",
        F.months_between("month", "_first").alias("months_known"),
        F.when(F.months_between("month", "_prev") == 1, 1.0).otherwise(0.0).alias("active_last_month"),
        F.log1p(zero("host_shows")).alias("log_host_shows"),
        F.when(F.col("_first_follow") < F.add_months("month", 1), 1.0).otherwise(0.0).alias("follows"),
        F.log1p(zero("orders")).alias("log_orders"),
        F.when(F.months_between("_next", "month") == 1, 1.0).otherwise(0.0).alias("label"),
    )


def repeat_visit_propensity(src: Sources, score_month: str = "2025-02") -> DataFrame:
    """Scores each pair active in ``score_month`` for a visit next month."""
    start = dt.date.fromisoformat(score_month + "-01")
    cutoff = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = stored(pair_months(src, cutoff))
    # Training months end one month before the score month, so every label
    # (a visit in the following month) is known before the cutoff.
    train = rows.where(F.col("month") < F.lit(start))
    score = rows.where(F.col("month") == F.lit(start))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    assembled = assembler.transform(train)
    scaler_model = scaler.fit(assembled)
    model = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label").fit(scaler_model.transform(assembled))
    scored = model.transform(scaler_model.transform(assembler.transform(score)))
    return scored.select(
        "creator_id", "viewer_id", vector_to_array("probability")[1].cast("double").alias("score")
    )


def next_month_outcome(src: Sources, score_month: str = "2025-02") -> DataFrame:
    """The true outcome for evaluation: pairs with a view of the host's show
    starting in the month after ``score_month``."""
    start = dt.date.fromisoformat(score_month + "-01")
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    after = (nxt.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    shows = src.live_shows.where((F.col("start_at") >= ts_lit(nxt)) & (F.col("start_at") < ts_lit(after)))
    return (
        src.show_views.where(F.col("viewer_id").isNotNull())
        .select("show_id", "viewer_id")
        .join(shows.select("show_id", "creator_id"), "show_id", "inner")
        .select("creator_id", "viewer_id")
        .distinct()
        .withColumn("returned", F.lit(1.0))
    )
