"""Current restriction state of every page, kept up to date from the change-event stream.

Each micro-batch: explode its distinct events into (page, type, level) entries and
merge them into the stored state by taking, per type, the entry of the greatest
(event instant, event id). Because the merge is a max, events may arrive in any
order, and an event that comes again, in whatever batch, changes nothing; so a
batch never reads earlier events. The state table is bucketed by page,
so a batch rewrites only the buckets it touches; the stream's checkpoint makes
a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.dates import event_instant
from trafficlens.functions.state import canonical_entries
from trafficlens.sources.state_table import BucketedState
from trafficlens.sources.tables import stream_table

SEEN_SCHEMA = ("event_id string, database string, page_id bigint, meta_dt string, "
               "at timestamp_ntz")


def list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the ``batch_id=N`` sub-folders of ``folder`` (none if it does not exist)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def event_rows(events: DataFrame) -> DataFrame:
    """Distinct change events with their instant."""
    return events.dropDuplicates(["meta_id"]).select(
        "database", "page_id", F.col("meta_id").alias("event_id"), "meta_dt", "page_restrictions",
        event_instant("meta_dt").alias("at"))


class RestrictionStateStream:
    """Stored state and seen events of one continuous job under ``work``.

    The state lives in a bucketed table; the events applied by each batch are kept
    under the batch id for the per-page event counts.
    """

    def __init__(self, spark: SparkSession, work: str, buckets: int = 64):
        self.spark = spark
        self.work = work
        self.state = BucketedState(spark, f"{work}/state", ["database", "page_id"], buckets)

    def _seen(self) -> DataFrame | None:
        ids = list_batch_ids(self.spark, f"{self.work}/seen")
        if not ids:
            return None
        paths = [f"{self.work}/seen/batch_id={i}" for i in ids]
        return self.spark.read.schema(SEEN_SCHEMA).parquet(*paths)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = event_rows(batch)
        # A replayed batch rewrites its own record of applied events.
        path = f"{self.work}/seen/batch_id={batch_id}"
        events.select("event_id", "database", "page_id", "meta_dt", "at", "page_restrictions") \
            .write.mode("overwrite").parquet(path)
        applied = self.spark.read.parquet(path)
        entries = applied.select(
            "database", "page_id",
            F.explode(F.from_json("page_restrictions", "map<string,string>")).alias("type", "level"),
            F.struct("at", "event_id").alias("ord"))
        self.state.merge(entries)

    def current(self) -> DataFrame:
        """One row per (database, page_id): canonical state, last applied event time text, events applied."""
        seen = self._seen()
        if seen is None:
            return self.spark.createDataFrame(
                [], "database string, page_id bigint, state string, last_event string, n_events bigint")
        summary = seen.groupBy("database", "page_id").agg(
            F.countDistinct("event_id").alias("n_events"),
            F.max(F.struct("at", "event_id", "meta_dt")).alias("last"))
        stored = self.state.read()
        if stored is None:
            stored = self.spark.createDataFrame(
                [], "database string, page_id bigint, type string, level string")
        states = stored.groupBy("database", "page_id").agg(
            F.array_sort(F.collect_list(F.struct(F.col("type").alias("key"), F.col("level").alias("value"))))
            .alias("e"))
        return summary.join(states, ["database", "page_id"], "left").select(
            "database", "page_id", canonical_entries("e").alias("state"),
            F.col("last.meta_dt").alias("last_event"), F.col("n_events").cast("bigint").alias("n_events"))


def run_restriction_stream(spark: SparkSession, data_dir: str, work: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all available change-event files and return every page's current state."""
    job = RestrictionStateStream(spark, work)
    source = stream_table(spark, data_dir, "restriction_changes", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job.current()
