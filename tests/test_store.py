"""Stored tables: a replacement leaves only the new rows, and a keyed merge
replaces, inserts and re-applies without duplicates."""

import datetime as dt
import os
import pathlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hostlens.plans.incremental import upsert_orders
from hostlens.sources.store import TableStore
from hostlens.sources.tables import SCHEMAS, SchemaMismatch, read_table

SCHEMA = "key bigint, period string, value bigint"


def test_replace_twice_leaves_only_the_second_result(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1, "2025-01", 10), (2, "2025-02", 20)], SCHEMA)
    second = spark.createDataFrame([(3, "2025-02", 30)], SCHEMA)
    store.replace(first, "t", partition_by=["period"])
    got = store.replace(second, "t", partition_by=["period"])
    assert got.columns == ["key", "period", "value"]
    assert [tuple(r) for r in got.collect()] == [(3, "2025-02", 30)]


def test_known_order_is_replaced_in_whatever_month_it_is_stored(spark, scratch):
    schema, month = SCHEMAS["show_orders"], lambda m: dt.datetime(2025, m, 3)
    row = lambda i, items, m: (i, 10, 7, items, 0, 500, month(m))
    first = spark.createDataFrame([row(1, 1, 1), row(2, 1, 2), row(3, 1, 2)], schema)
    second = spark.createDataFrame([row(1, 5, 3), row(2, 6, 3)], schema)
    got = upsert_orders(spark, f"{scratch}/orders", [first, second, second])
    assert sorted((r.order_id, r.order_number_items) for r in got.collect()) == [(1, 5), (2, 6), (3, 1)]


def test_damaged_table_is_an_error_and_not_a_new_table(spark, scratch):
    schema = SCHEMAS["show_orders"]
    rows = spark.createDataFrame([(1, 10, 7, 1, 0, 500, dt.datetime(2025, 1, 3))], schema)
    (pathlib.Path(scratch) / "orders").mkdir()
    (pathlib.Path(scratch) / "orders" / "part-0.parquet").write_bytes(b"made-up damage")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        upsert_orders(spark, f"{scratch}/orders", [rows])
    assert (pathlib.Path(scratch) / "orders" / "part-0.parquet").read_bytes() == b"made-up damage"


def test_every_file_of_a_table_is_checked_and_again_when_rewritten(spark, scratch):
    path = f"{scratch}/show_stats.parquet"
    good = spark.createDataFrame([(1, 5)], SCHEMAS["show_stats"])
    good.write.parquet(path)
    assert read_table(spark, scratch, "show_stats").count() == 1
    good.drop("unique_viewers").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="unique_viewers"):
        read_table(spark, scratch, "show_stats")
    good.write.mode("overwrite").parquet(path)
    assert read_table(spark, scratch, "show_stats").count() == 1
    name = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    pq.write_table(pa.table({"show_id": [1], "unique_viewers": ["many"]}), f"{path}/{name}")
    with pytest.raises(SchemaMismatch, match="unique_viewers"):
        read_table(spark, scratch, "show_stats")
