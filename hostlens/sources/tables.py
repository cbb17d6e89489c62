"""The raw marketplace tables and a typed reader for them.

Every job reads its inputs through :func:`read_table`, which checks the file's
columns and types against the declared contract before any work starts: a
file whose columns or types drifted is rejected instead of silently producing
NULLs or wrong casts deep inside a report.

Only the Parquet footers are read for the check, each by a task, and only once
for a set of files.  Projection and filters applied later still reach the scan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from hostlens.session import fit_tasks

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Click counters of a view row, in source order.
CLICK_COUNTERS = (
    "host_follow_clicks",
    "sent_show_comments_clicks",
    "sent_show_reactions_clicks",
    "show_listing_likes_clicks",
    "show_bid_clicks",
    "show_listing_detail_clicks",
    "show_host_closet_clicks",
    "show_giveaways_entered_clicks",
)

SCHEMAS: dict[str, T.StructType] = {
    "live_shows": _schema(
        ("show_id", _L), ("creator_id", _L), ("start_at", _TS),
        ("origin_domain", _S), ("title", _S), ("type", _S),
    ),
    "show_stats": _schema(("show_id", _L), ("unique_viewers", _L)),
    "show_views": _schema(
        ("show_id", _L), ("viewer_id", _L), ("host_id", _L),
        *[(c, _L) for c in CLICK_COUNTERS],
        ("total_watched_show_minutes", _D),
    ),
    "show_orders": _schema(
        ("order_id", _L), ("show_id", _L), ("buyer_id", _L),
        ("order_number_items", _L), ("order_number_items_giveaway", _L),
        ("order_gmv_usd", _L), ("created_at", _TS),
    ),
    "auctions": _schema(("auction_id", _L), ("show_id", _L)),
    "giveaways": _schema(("giveaway_id", _L), ("show_id", _L)),
    "host_follows": _schema(
        ("host_id", _L), ("follower_id", _L), ("follow_quarter", T.DateType()),
    ),
    "user_segments": _schema(
        ("id", _L), ("user_type", _S), ("user_segment_daily", _S),
        ("start_date", _TS), ("end_date", _TS),
    ),
    "user_milestones": _schema(
        ("user_id", _L), ("live_show_host_activated_at", _TS),
        ("show_host_activated_at", _TS), ("show_viewer_activated_at", _TS),
    ),
    "user_generations": _schema(("user_id", _L), ("generation", _S)),
    "user_names": _schema(("user_id", _L), ("username", _S)),
}


class SchemaMismatch(ValueError):
    """A source file does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, file: str = "") -> None:
    expected = SCHEMAS[name]
    got = [(f.name.lower(), f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        missing = sorted({n for n, _ in want} - {n for n, _ in got})
        extra = sorted({n for n, _ in got} - {n for n, _ in want})
        retyped = sorted(
            f"{n}: {t.simpleString()} (declared {dict(want)[n].simpleString()})"
            for n, t in got
            if n in dict(want) and dict(want)[n] != t
        )
        raise SchemaMismatch(
            f"{file or name}: columns or types differ from the declared schema of {name}; "
            f"missing={missing} extra={extra} retyped={retyped}"
        )


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and time of change of a table's files, whose content is not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def table_version(spark: SparkSession, path: str) -> str:
    """A text that changes when a file of the table is added, removed or rewritten."""
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = table_files(spark, path).agg(F.count("*"), F.sum(each)).first()
    return f"{count}_{total}"


def check_files(spark: SparkSession, path: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` if any file below ``path`` has other columns
    or types than table ``name`` declares."""

    # All that runs in the tasks stands in here, so it is sent with them and the
    # executors need no copy of this package.
    def columns(file: str) -> str:
        store, place = FileSystem.from_uri(file.removeprefix("file:") if file.startswith("file:/") else file)
        found = from_arrow_schema(pq.read_schema(place, filesystem=store), prefer_timestamp_ntz=True)
        return T.StructType([T.StructField(f.name.lower(), f.dataType) for f in found.fields]).json()

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([columns(p) for p in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["path", "found"])

    found = table_files(spark, path).select("path").mapInArrow(footers, "path string, found string")
    odd = found.where(F.col("found") != SCHEMAS[name].json()).agg(F.min(F.struct("path", "found"))).first()[0]
    if odd:
        check_schema(name, T.StructType.fromJson(json.loads(odd.found)), odd.path)


# Tables whose files passed the check: name, path, number of files and their bytes.
_CHECKED: set[tuple[str, str, int, str]] = set()


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table from ``root/<name>.parquet`` with its declared schema.

    With ``validate``, the schema of every file is checked before any work
    starts, and again when the number of files or their size has changed.  Both
    come from the listing that the reader makes anyway, so a table that was
    checked before costs no job.  The size also fits the session's tasks to the
    table, see :func:`fit_tasks`."""
    path = table_path(root, name)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    size = str(table._jdf.queryExecution().analyzed().stats().sizeInBytes())
    fit_tasks(spark, int(size))
    if validate:
        files = (name, path, len(table._jdf.inputFiles()), size)
        if files not in _CHECKED:
            check_files(spark, path, name)
            _CHECKED.add(files)
    return table


class Sources:
    """Lazy bundle of the raw tables of one data folder.

    Each table is read (and its schema checked) the first time a job asks for
    it, so a job only touches the files it needs.  Tables can also be supplied
    directly, which is how tests and incremental runs pass their own frames.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy of this bundle with some tables swapped for other frames."""
        out = Sources(self.spark, self.root, **self._frames)
        out._frames.update(frames)
        return out
