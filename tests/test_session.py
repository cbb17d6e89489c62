"""Task sizes follow the tables that a session reads."""

import pytest

from hostlens import session
from hostlens.sources.tables import SCHEMAS, read_table

PARTITIONS = "spark.sql.shuffle.partitions"


@pytest.fixture()
def settings(spark):
    """The session's settings of task sizes, put back after the test."""
    before = {name: spark.conf.get(name) for name in (PARTITIONS, *session.TASK_SIZES)}
    yield spark.conf
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_larger_table_gets_more_and_not_larger_tasks(spark, settings, scratch, monkeypatch):
    path = f"{scratch}/show_stats.parquet"
    spark.createDataFrame([(i, i) for i in range(1000)], SCHEMAS["show_stats"]).write.parquet(path)
    for name in session.TASK_SIZES:
        settings.set(name, "256MB")
    monkeypatch.setattr(session, "FILE_BYTES", 100)
    assert read_table(spark, scratch, "show_stats").count() == 1000
    assert int(settings.get(PARTITIONS)) > 8
    assert {name: int(settings.get(name)) for name in session.TASK_SIZES} == session.TASK_SIZES


def test_finer_settings_stay(spark, settings):
    settings.set(PARTITIONS, "500")
    for name in session.TASK_SIZES:
        settings.set(name, "1MB")
    session.fit_tasks(spark, 100 * session.FILE_BYTES)
    assert settings.get(PARTITIONS) == "500"
    assert {settings.get(name) for name in session.TASK_SIZES} == {"1MB"}
