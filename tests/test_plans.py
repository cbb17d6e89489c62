"""Every query plans with built-in operators only: no Cartesian product, no
nested-loop join and no Python evaluation."""

import inspect
import re

import pytest

from hostlens import queries

# These run their stream or store their tables when called, so they are
# covered by their own tests rather than planned here.
RUNS_WHEN_CALLED = {
    "host_shortlist_job", "weekly_affinity_job", "generation_affinity_job", "raw_table_audit",
    "streaming_show_audience", "streaming_host_weekly_sales",
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]

NAMES = sorted(
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in RUNS_WHEN_CALLED
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_uses_built_in_operators(spark, name, capsys, data_dir):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    df.explain("formatted")
    plan = capsys.readouterr().out
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found


@pytest.mark.parametrize("name", ["weekly_affinity_fact", "monthly_affinity_fact"])
def test_facts_sort_their_rows_by_viewer_and_host_once(spark, name, capsys, data_dir):
    """The follower join takes the rows as the visit rank has sorted them, and the
    window of the monthly depth sorts by the same keys first."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        getattr(queries, name)(spark, data_dir("sf0.001")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines() if "Project" not in line]
    joins = [i for i, step in enumerate(steps) if re.match(r"SortMergeJoin \[(viewer_id|creator_id)#\w+, (viewer_id|creator_id)#", step)]
    assert len(joins) == 1 and steps[joins[0] + 1].startswith("Window [rank(")
    windows = [step for step in steps if step.startswith("Window [") and "viewer_id#" in step]
    assert windows and all(re.search(r"\], \[viewer_id#\w+, creator_id#", step) for step in windows)
