"""Jobs of the protection study: dump scans, snapshots, change events and replayed states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions import dates as DTF
from trafficlens.functions.state import canonical_entries, canonical_state, merge_state as merge_maps
from trafficlens.functions.text import count_share_label, interval_label
from trafficlens.jobs import common
from trafficlens.jobs.studies import bootstrap_mean_ci
from trafficlens.operators import restrictions as RS
from trafficlens.plans import protection_study as P5
from trafficlens.session import run_dir
from trafficlens.sources.state_table import BucketedState


def _tuples(spark, data_dir):
    return RS.scan_restriction_dump(common.dump_lines(spark, data_dir))


def _dump_dates(spark, data_dir):
    return sorted(r[0] for r in common.dump_lines(spark, data_dir).select("dump_date").distinct().collect())


def _states(spark, data_dir):
    lines = common.dump_lines(spark, data_dir)
    return P5.page_states(common.listed_pages(spark, data_dir), RS.scan_restriction_dump(lines),
                          common.changes(spark, data_dir), P5.start_dump(lines))


def _study(spark, data_dir):
    return P5.study_rows(_states(spark, data_dir))


def _n_pages(spark, data_dir):
    return RS.listed_dates(common.listed_pages(spark, data_dir)).count()


def scan_restriction_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuples(spark, data_dir)


def snapshot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.snapshot_state(_tuples(spark, data_dir))


def restrict_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.restrict_to_cohort(_tuples(spark, data_dir), common.listed_pages(spark, data_dir))


def unexpired_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.unexpired_restrictions(_tuples(spark, data_dir), common.listed_pages(spark, data_dir))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.level_counts(unexpired_restrictions(spark, data_dir))


def scan_changes(spark: SparkSession, data_dir: str, wiki: str = settings.CHANGES_WIKI,
                 since=settings.CHANGES_SINCE) -> DataFrame:
    return RS.scan_changes(common.changes(spark, data_dir), wiki, since)


def changes_with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.changes_with_cohort(scan_changes(spark, data_dir), common.listed_pages(spark, data_dir))


def ordered_changes(spark: SparkSession, data_dir: str, n: int = 100000) -> DataFrame:
    return RS.ordered_changes(scan_changes(spark, data_dir), n)


def state_at_first_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return _states(spark, data_dir).select("pageid", "first_date", canonical_entries("at_start").alias("state"))


def state_after_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return _states(spark, data_dir).select("pageid", "first_date", canonical_entries("after_post").alias("state"))


def state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    diff = RS.state_diff(_states(spark, data_dir))
    shape = "array<struct<type:string,level:string>>"
    return diff.select("pageid", F.col("added").cast(shape).alias("added"),
                       F.col("removed").cast(shape).alias("removed"))


def protection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed page: state at and after first listing, direction, entries added and removed.

    The level counts, state frequencies, direction and difference summaries are
    saved next to the per-page table in the shared folder.
    """
    return P5.protection_study(spark, common.listed_pages(spark, data_dir), common.dump_lines(spark, data_dir),
                               common.changes(spark, data_dir), run_dir(spark, "protection_study"))


def state_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return P5.state_frequencies(_study(spark, data_dir), _n_pages(spark, data_dir))


def protection_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return P5.protection_direction(spark, _study(spark, data_dir), _n_pages(spark, data_dir))


def protection_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P5.protection_diff_counts(_study(spark, data_dir), _n_pages(spark, data_dir))


def merge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-dump state overlaid with the later dump's state, per page in either dump."""
    maps = RS.snapshot_maps(_tuples(spark, data_dir))
    dates = _dump_dates(spark, data_dir)
    left = maps.where(F.col("dump_date") == F.lit(dates[0])).select(
        F.col("pr_page").alias("page_id"), F.col("state").alias("l"))
    right = maps.where(F.col("dump_date") == F.lit(dates[-1])).select(
        F.col("pr_page").alias("page_id"), F.col("state").alias("r"))
    return left.join(right, "page_id", "full").select(
        "page_id", canonical_state(merge_maps("l", "r")).alias("merged"))


def restriction_state_merge(spark: SparkSession, data_dir: str, buckets: int = 64,
                            work: str | None = None) -> DataFrame:
    """Seed a per-page state table from the start dump and upsert the change events month by month.

    The stored state is keyed by page and type and bucketed by page; each arrival month is one batch
    that rewrites only the buckets it touches. Merging an event again changes nothing. With the
    ``work`` folder of an earlier run, the events are merged into the state stored there.
    """
    work = work or run_dir(spark, "restriction_state")
    store = BucketedState(spark, f"{work}/state", ["page_id"], buckets)
    if store.read() is None:
        first = _dump_dates(spark, data_dir)[0]
        store.merge(RS.seed_state(_tuples(spark, data_dir).where(F.col("dump_date") == F.lit(first))))
    scanned = common.changes(spark, data_dir).where(F.col("database") == settings.CHANGES_WIKI)
    months = sorted((r.year, r.month) for r in scanned.select("year", "month").distinct().collect()
                    if (r.year, r.month) >= settings.CHANGES_SINCE)
    for y, m in months:
        events = RS.scan_changes(scanned.where((F.col("year") == y) & (F.col("month") == m)))
        store.merge(RS.ordered_change_entries(RS.change_entries(events)))
    # A page whose changes hold no entry has no stored type, but it has a row.
    pages = f"{work}/changed_pages"
    RS.scan_changes(scanned).select("page_id").distinct().write.mode("append").parquet(pages)
    return RS.canonical_by_page(store.read()).join(spark.read.parquet(pages).distinct(), "page_id", "full")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-date texts and event-time texts with the calendar day each denotes."""
    firsts = common.listed_pages(spark, data_dir).select(
        F.lit("first_date").alias("source"), F.col("first_date").alias("text")).distinct()
    events = common.changes(spark, data_dir).select(
        F.lit("meta_dt").alias("source"), F.col("meta_dt").alias("text")).distinct()
    return firsts.select("source", "text", DTF.underscore_date("text").alias("day")).unionByName(
        events.select("source", "text", DTF.event_day("text").alias("day")))


def format_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study statistics as text: the watcher interval and the direction counts with shares."""
    ci = bootstrap_mean_ci(spark, data_dir).select(
        F.lit("watchers_at_listing").alias("name"), interval_label("mean", "lo", "hi").alias("text"))
    dirs = protection_direction(spark, data_dir).select(
        F.col("direction").alias("name"), count_share_label("n", "share").alias("text"))
    return ci.unionByName(dirs)

