"""The day-partitioned daily referral table: creation, per-day overwrite, backfill and scans.

The table is a Parquet table partitioned by integer (year, month, day). A day is
always written by naming its partition, so rerunning a day replaces it and a
rerun that produces no rows leaves that day empty while other days stay as they were.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import unique_name
from trafficlens.sources.logs import as_date, on_days, partition_date
from trafficlens.sources.tables import is_directory

DAILY_DDL = """(
    source         STRING COMMENT 'Social platform that referred the views',
    lang           STRING COMMENT 'Language edition, e.g. en',
    page_id        BIGINT COMMENT 'Page id within its language edition',
    sviews_desktop BIGINT COMMENT 'Desktop views referred by the platform',
    sviews_mobile  BIGINT COMMENT 'Mobile-web views referred by the platform',
    total_views    BIGINT COMMENT 'Views of the page from all sources that day',
    year INT, month INT, day INT
)"""

VALUE_COLUMNS = ["source", "lang", "page_id", "sviews_desktop", "sviews_mobile", "total_views"]


def create_daily_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the partitioned daily table at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {DAILY_DDL} USING parquet "
        f"PARTITIONED BY (year, month, day) LOCATION '{location}'"
    )


def overwrite_day(spark: SparkSession, rows: DataFrame, table: str, day) -> None:
    """Replace partition ``day`` of the table with ``rows``; no rows clears the day.

    The partition is named in the statement (a static overwrite), which is what
    makes an empty result clear the day instead of leaving stale rows.
    """
    d = as_date(day)
    view = unique_name("daily_rows")
    rows.select(*VALUE_COLUMNS).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (year={d.year}, month={d.month}, day={d.day}) "
            f"SELECT {', '.join(VALUE_COLUMNS)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions that receive rows."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def present_days(spark: SparkSession, table: str) -> set[_dt.date]:
    """Partition days registered in the table (catalog metadata only)."""
    out = set()
    for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
        parts = dict(p.split("=", 1) for p in r[0].split("/"))
        out.add(_dt.date(int(parts["year"]), int(parts["month"]), int(parts["day"])))
    return out


def mark_done(spark: SparkSession, manifest: str, days: Iterable) -> None:
    """Record finished days in the backfill manifest (appended Parquet, one row per day)."""
    df = spark.createDataFrame([(as_date(d),) for d in days], "day date")
    df.write.mode("append").parquet(manifest)


def done_days(spark: SparkSession, manifest: str) -> set[_dt.date]:
    """Days recorded as finished; empty when the manifest does not exist yet."""
    if not is_directory(spark, manifest):
        return set()
    return {r.day for r in spark.read.schema("day date").parquet(manifest).collect()}


def backfill(spark: SparkSession, compute: Callable[[list], DataFrame], table: str, days: Iterable,
             work: str, days_per_batch: int | None = None, redo: Iterable = ()) -> list[_dt.date]:
    """Write every day in ``days`` not yet finished, in batches of days; resumable after a stop.

    ``compute(batch_days)`` returns the table rows for those days (one job per
    batch, all days in one job by default). Finished days are listed in a
    manifest under ``work``; calling again with the same ``work`` folder
    completes the missing days only. Days in ``redo`` are recomputed and
    replaced even if finished. Returns the days written.
    """
    days = sorted({as_date(d) for d in days})
    redo = {as_date(d) for d in redo}
    manifest = f"{work}/finished_days"
    finished = done_days(spark, manifest)
    todo = [d for d in days if d not in finished or d in redo]
    size = days_per_batch or max(len(todo), 1)
    for i in range(0, len(todo), size):
        batch = todo[i:i + size]
        staging = f"{work}/staging/{batch[0].isoformat()}-{len(batch)}-{uuid.uuid4().hex[:8]}"
        write_batch(spark, compute(batch), table, batch, staging)
        mark_done(spark, manifest, batch)
    return todo


def write_batch(spark: SparkSession, rows: DataFrame, table: str, batch: list[_dt.date], staging: str) -> None:
    """Replace the batch's days in the table.

    When none of the days exists in the table yet, the rows go straight in with a
    dynamic partition overwrite. Otherwise they are first written to ``staging``
    to learn which days have rows: days with rows are then replaced by a dynamic
    overwrite, and days that existed but now have no rows are cleared by a
    named overwrite.
    """
    batch_days = set(batch)
    existing = present_days(spark, table) & batch_days
    # Gathered by day first, so that a day gets few files; large days are split again.
    rows = rows.select(*VALUE_COLUMNS, "year", "month", "day").hint("rebalance", F.col("year"), F.col("month"), F.col("day"))
    if not existing:
        with dynamic_partition_overwrite(spark):
            rows.write.mode("overwrite").insertInto(table)
        return
    rows.write.parquet(staging)
    staged = spark.read.parquet(staging)
    nonempty = {
        _dt.date(r.year, r.month, r.day)
        for r in staged.select("year", "month", "day").distinct().collect()
    }
    if nonempty:
        with dynamic_partition_overwrite(spark):
            staged.write.mode("overwrite").insertInto(table)
    empty = spark.createDataFrame([], staged.select(*VALUE_COLUMNS).schema)
    for d in sorted(existing - nonempty):
        overwrite_day(spark, empty, table, d)


def scan_daily(daily: DataFrame, day, lang: str) -> DataFrame:
    """One language's rows for a day and the calendar day before, with the partition date."""
    d = as_date(day)
    prev = d - _dt.timedelta(days=1)
    return daily.where(on_days([d, prev]) & (F.col("lang") == lang)).select(
        partition_date().alias("date"), "source", "lang", "page_id",
        "sviews_desktop", "sviews_mobile", "total_views",
    )
