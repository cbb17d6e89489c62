"""Approximate audiences stay near the exact counts, and the repeat-visit
propensity ranks held-out outcomes better than chance."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hostlens import queries
from hostlens.config import DEFAULTS
from hostlens.functions.columns import engaged_test
from hostlens.plans import audience, propensity
from hostlens.sources.tables import Sources


def _close(approx, exact):
    """Within four standard errors of the sketch, or 2 for tiny counts."""
    return abs(approx - exact) <= max(2, 4 * audience.APPROX_RSD * exact)


def test_approx_host_audience_is_near_exact(spark, data_dir):
    src = Sources(spark, data_dir("sf0.01"))
    v = F.col("viewer_id")
    exact = (
        src.show_views.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.count_distinct(v).alias("_viewers"),
             F.count_distinct(F.when(engaged_test(DEFAULTS.engaged_minutes), v)).alias("_engaged"))
    )
    rows = audience.approx_host_audience(src, DEFAULTS).join(exact, "host_id", "full").collect()
    assert rows
    for r in rows:
        assert _close(r.viewers, r._viewers) and _close(r.engaged_viewers, r._engaged), r


def test_propensity_ranks_held_out_returns(spark, data_dir):
    src = Sources(spark, data_dir("sf0.01"))
    scores = propensity.repeat_visit_propensity(src, "2025-02")
    outcome = propensity.next_month_outcome(src, "2025-02")
    labelled = scores.join(outcome, ["creator_id", "viewer_id"], "left").select(
        "score", F.coalesce("returned", F.lit(0.0)).alias("label")
    )
    assert labelled.where("score < 0 or score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc > 0.65, auc


def test_propensity_reads_stored_features(spark, data_dir):
    scores = propensity.repeat_visit_propensity(Sources(spark, data_dir("sf0.001")), "2025-02")
    assert scores.inputFiles() and not [f for f in scores.inputFiles() if "/stored-" not in f]
