"""Continuous daily referral counts from the request log read as a file stream.

Each micro-batch is reduced to partial counts per (day, platform, language,
page) and stored under its day and batch id, so a replayed batch after a
restart replaces its own partials instead of adding to them (exactly-once with
the stream's checkpoint), and recomputing a day lists and reads that day only. A partition day is written to the daily table once the
stream has moved past it (a later partition day, plus one day for late rows,
has arrived), and every remaining day is written when the available input is
consumed. A day is always written from the sum of all its partials, so a group
appears only with its complete counts.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.operators import referrals as R
from trafficlens.plans.daily_referrals import with_partition_columns
from trafficlens.sources import daily_table as DT
from trafficlens.sources.logs import on_days, scan_requests
from trafficlens.sources.tables import is_directory, stream_table

PARTIAL_SCHEMA = ("source string, lang string, page_id bigint, sviews_desktop bigint, "
                  "sviews_mobile bigint, n_requests bigint, date date, batch_id bigint")


def batch_partials(batch: DataFrame) -> DataFrame:
    """Partial counts of one micro-batch of raw request rows, every language."""
    refs = R.project_referrals(R.social_prefilter(R.human_article_views(scan_requests(batch), settings.ALL_LANGS)))
    return R.platform_view_counts(refs)


def list_subdirs(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Values of the ``prefix<value>`` sub-folders of ``folder`` (none if it does not exist)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName()[len(prefix):] for st in fs.listStatus(path)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


class ReferralCountStream:
    """State and sinks of one continuous referral-count job, all under ``work``."""

    def __init__(self, spark: SparkSession, hourly: DataFrame, table: str, work: str,
                 data_threshold: int = settings.DATA_THRESHOLD, lateness_days: int = 1):
        self.spark = spark
        self.hourly = hourly
        self.table = table
        self.work = work
        self.partials = f"{work}/partials"
        self.written = f"{work}/written_days"
        self.data_threshold = data_threshold
        self.lateness = _dt.timedelta(days=lateness_days)
        DT.create_daily_table(spark, table, f"{work}/table")

    def _partial_days(self) -> dict[_dt.date, int]:
        """Each stored day with the newest batch that added partials to it (from folder names only)."""
        out = {}
        for day_dir in list_subdirs(self.spark, self.partials, "date="):
            d = _dt.date.fromisoformat(day_dir)
            batches = [int(b) for b in list_subdirs(self.spark, f"{self.partials}/date={day_dir}", "batch_id=")]
            if batches:
                out[d] = max(batches)
        return out

    def _day_partials(self, days) -> DataFrame:
        """Stored partials of the given days; only those days' folders are listed and read."""
        paths = [f"{self.partials}/date={d.isoformat()}" for d in days]
        return self.spark.read.schema(PARTIAL_SCHEMA).option("basePath", self.partials).parquet(*paths)

    def write_days(self, days) -> None:
        """Recompute the given days from all their stored partials and replace them in the daily table."""
        days = sorted(days)
        if not days:
            return
        parts = self._day_partials(days)
        counts = parts.groupBy("date", "source", "lang", "page_id").agg(
            F.sum("sviews_desktop").alias("sviews_desktop"), F.sum("sviews_mobile").alias("sviews_mobile"),
            F.sum("n_requests").alias("n_requests"))
        groups = R.min_count_threshold(counts, self.data_threshold)
        hours = R.eligible_totals(self.hourly.where(on_days(days)), settings.ALL_LANGS)
        totals = R.total_views(R.hourly_for_pages(hours, R.distinct_pages(groups)))
        rows = with_partition_columns(R.attach_totals(groups, totals))
        staging = f"{self.work}/staging/{days[0]}-{len(days)}-{uuid.uuid4().hex[:8]}"
        DT.write_batch(self.spark, rows, self.table, days, staging)

    def _written_batches(self) -> dict[_dt.date, int]:
        written = {}
        if is_directory(self.spark, self.written):
            for r in self.spark.read.schema("date date, batch_id bigint").parquet(self.written) \
                    .groupBy("date").agg(F.max("batch_id").alias("b")).collect():
                written[r.date] = r.b
        return written

    def _write_stale(self, among=None) -> None:
        """Write the days (of ``among``, or all) whose newest partial batch is newer than their last write."""
        latest = self._partial_days()
        written = self._written_batches()
        days = sorted(d for d, b in latest.items() if written.get(d, -1) < b and (among is None or d in among))
        if not days:
            return
        self.write_days(days)
        self.spark.createDataFrame([(d, latest[d]) for d in days], "date date, batch_id bigint") \
            .write.mode("append").parquet(self.written)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: store this batch's partials, then write the days the stream has passed."""
        partial = batch_partials(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # Stored day first (date=D/batch_id=N), so recomputing a day lists and reads only that day;
        # a replayed batch replaces exactly its own folders.
        # The micro-batch runs in the stream's own session, so the overwrite mode is set on the writer.
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "batch_id").parquet(self.partials))
        latest = self._partial_days()
        if latest:
            # Not only days of this batch: a day may close long after its last rows came.
            self._write_stale({d for d in latest if d + self.lateness < max(latest)})

    def flush(self) -> None:
        """Write every day whose partials changed since it was last written (end of the available input)."""
        if not is_directory(self.spark, self.partials):
            return
        self._write_stale()


def run_referral_stream(spark: SparkSession, data_dir: str, hourly: DataFrame, table: str, work: str,
                        data_threshold: int = settings.DATA_THRESHOLD,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all available request-log files, keep the daily table current, and return it.

    Progress lives in ``work``/checkpoint: rerunning with the same ``work``
    resumes after the last committed batch without losing or double-counting rows.
    """
    job = ReferralCountStream(spark, hourly, table, work, data_threshold)
    source = stream_table(spark, data_dir, "pageview_requests", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    job.flush()
    return spark.table(table)
