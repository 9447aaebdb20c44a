"""Jobs that build and query the daily referral table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.urls import classify_platform as platform_of
from trafficlens.functions.urls import project_key as project_key_of
from trafficlens.functions.urls import referer_host as host_of
from trafficlens.jobs import common
from trafficlens.operators import referrals as R
from trafficlens.plans import daily_referrals as P1
from trafficlens.session import ensure_checkpoint_dir, run_dir, unique_name
from trafficlens.sources import daily_table as DT
from trafficlens.sources.logs import latest_day, partition_days
from trafficlens.sources.logs import scan_hourly as scan_hourly_rows
from trafficlens.sources.logs import scan_requests as scan_request_rows


def _refs(spark, data_dir, langs=None):
    log = scan_request_rows(common.requests(spark, data_dir))
    return R.project_referrals(R.social_prefilter(R.human_article_views(log, langs)))


def scan_requests(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """One partition day of the request log (the most recent by default)."""
    req = common.requests(spark, data_dir)
    return scan_request_rows(req, day or latest_day(req))


def scan_hourly(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """One partition day of the hourly totals (the request log's most recent day by default)."""
    day = day or latest_day(common.requests(spark, data_dir))
    return scan_hourly_rows(common.hourly(spark, data_dir), day)


def human_article_views(spark: SparkSession, data_dir: str, langs=None) -> DataFrame:
    return R.human_article_views(scan_request_rows(common.requests(spark, data_dir)), langs)


def social_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.social_prefilter(scan_request_rows(common.requests(spark, data_dir))).select(
        "dt", "referer", "project", "page_id", "access_method", "year", "month", "day")


def project_referrals(spark: SparkSession, data_dir: str, langs=None) -> DataFrame:
    return _refs(spark, data_dir, langs)


def platform_view_counts(spark: SparkSession, data_dir: str, langs=None) -> DataFrame:
    return R.platform_view_counts(_refs(spark, data_dir, langs))


def min_count_threshold(spark: SparkSession, data_dir: str, langs=None,
                        data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    return R.min_count_threshold(R.platform_view_counts(_refs(spark, data_dir, langs)), data_threshold)


def _stored_groups(spark: SparkSession, data_dir: str, langs, data_threshold: int) -> DataFrame:
    """The kept groups, stored once because totals need them more than once; the request log is read once."""
    ensure_checkpoint_dir(spark)
    return min_count_threshold(spark, data_dir, langs, data_threshold).checkpoint()


def distinct_pages(spark: SparkSession, data_dir: str, langs=None,
                   data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    return R.distinct_pages(min_count_threshold(spark, data_dir, langs, data_threshold))


def eligible_totals(spark: SparkSession, data_dir: str, langs=None) -> DataFrame:
    return R.eligible_totals(common.hourly(spark, data_dir), langs)


def hourly_for_pages(spark: SparkSession, data_dir: str, langs=None,
                     data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    pages = distinct_pages(spark, data_dir, langs, data_threshold)
    return R.hourly_for_pages(common.hourly(spark, data_dir), pages)


def total_views(spark: SparkSession, data_dir: str, langs=None,
                data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    groups = _stored_groups(spark, data_dir, langs, data_threshold)
    return P1.page_totals(common.hourly(spark, data_dir), groups, None, langs)


def attach_totals(spark: SparkSession, data_dir: str, langs=None,
                  data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    groups = _stored_groups(spark, data_dir, langs, data_threshold)
    totals = P1.page_totals(common.hourly(spark, data_dir), groups, None, langs)
    return R.attach_totals(groups, totals)


def referer_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host of every distinct referer in the log."""
    refs = common.requests(spark, data_dir).select("referer").where(F.col("referer").isNotNull()).distinct()
    return refs.select("referer", host_of("referer").alias("host"))


def classify_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform of every distinct referring host in the log."""
    hosts = referer_host(spark, data_dir).select("host").where(F.col("host").isNotNull()).distinct()
    return hosts.select("host", platform_of("host").alias("platform"))


def project_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly-table project key of each language in the log, with its number of hourly rows."""
    langs = (common.requests(spark, data_dir).select(F.col("normalized_host_project").alias("lang"))
             .where(F.col("lang").isNotNull()).distinct()
             .select("lang", project_key_of("lang", settings.WIKI_FAMILY).alias("project")))
    counts = common.hourly(spark, data_dir).groupBy("project").agg(F.count(F.lit(1)).alias("hourly_rows"))
    return (langs.join(counts, "project", "left")
            .select("lang", "project", F.coalesce("hourly_rows", F.lit(0)).cast("bigint").alias("hourly_rows")))


def new_daily_table(spark: SparkSession, name: str = "daily_referrals") -> str:
    """Create an empty daily table in a fresh shared folder and return its name."""
    table = unique_name(name)
    DT.create_daily_table(spark, table, run_dir(spark, name))
    return table


def daily_referrals(spark: SparkSession, data_dir: str, day=None, langs=None,
                    data_threshold: int = settings.DATA_THRESHOLD, table: str | None = None) -> DataFrame:
    """Compute one day (the most recent by default), store it in the daily table, and read it back.

    An invalid date is refused with ValueError; the table is created if absent,
    and only partition ``day`` is replaced (an empty result clears it).
    """
    req, hr = common.requests(spark, data_dir), common.hourly(spark, data_dir)
    day = DT.as_date(day) if day is not None else latest_day(req)
    if table is None:
        table = new_daily_table(spark)
    else:
        DT.create_daily_table(spark, table, run_dir(spark, "daily_referrals"))
    DT.overwrite_day(spark, P1.daily_referrals(req, hr, [day], langs, data_threshold), table, day)
    return spark.table(table).where(DT.on_days([day]))


def build_backfill(spark: SparkSession, data_dir: str, data_threshold: int = settings.DATA_THRESHOLD,
                   table: str | None = None, work: str | None = None,
                   days_per_batch: int | None = settings.BACKFILL_DAYS, redo: Iterable = ()) -> str:
    """Write every partition day and language of the log to the daily table; returns the table name.

    Passing the ``work`` folder and ``table`` of a stopped run resumes it: finished batches of days stay,
    except for the days in ``redo``, which are computed anew and replaced.
    """
    req, hr = common.requests(spark, data_dir), common.hourly(spark, data_dir)
    langs = settings.ALL_LANGS
    work = work or run_dir(spark, "referral_backfill")
    table = table or unique_name("daily_referrals")
    DT.create_daily_table(spark, table, f"{work}/table")
    DT.backfill(spark, lambda batch: P1.daily_referrals(req, hr, batch, langs, data_threshold),
                table, partition_days(req), work, days_per_batch, redo)
    return table


def referral_backfill(spark: SparkSession, data_dir: str, data_threshold: int = settings.DATA_THRESHOLD,
                      table: str | None = None, work: str | None = None,
                      days_per_batch: int | None = settings.BACKFILL_DAYS, redo: Iterable = ()) -> DataFrame:
    """The daily table built for every day and language of the request log; see ``build_backfill`` for resuming."""
    return spark.table(build_backfill(spark, data_dir, data_threshold, table, work, days_per_batch, redo))


def backfill_rows(spark: SparkSession, data_dir: str,
                  data_threshold: int = settings.DATA_THRESHOLD, langs=settings.ALL_LANGS) -> DataFrame:
    """Rows of the full daily table as a DataFrame, computed without storing them; of all languages or those named."""
    req = common.requests(spark, data_dir)
    return P1.daily_referrals(req, common.hourly(spark, data_dir), None, langs, data_threshold)


def overwrite_day(spark: SparkSession, data_dir: str, day=None,
                  data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    """Backfill the table, then recompute one day for all languages and replace it; returns the whole table."""
    req, hr = common.requests(spark, data_dir), common.hourly(spark, data_dir)
    table = build_backfill(spark, data_dir)
    day = DT.as_date(day) if day is not None else latest_day(req)
    rows = P1.daily_referrals(req, hr, [day], settings.ALL_LANGS, data_threshold)
    DT.overwrite_day(spark, rows, table, day)
    return spark.table(table)


def scan_daily(spark: SparkSession, data_dir: str, day=None, lang: str = "en") -> DataFrame:
    """One language's stored rows of a day and the day before (most recent day by default)."""
    table = build_backfill(spark, data_dir)
    day = DT.as_date(day) if day is not None else latest_day(common.requests(spark, data_dir))
    return DT.scan_daily(spark.table(table), day, lang)


def platform_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral volume per day, platform and language, every language, before the retention threshold."""
    return R.platform_daily_totals(_refs(spark, data_dir, settings.ALL_LANGS))


def referral_share(spark: SparkSession, data_dir: str,
                   data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    """Share of each kept article's total views per day that each platform referred, every language."""
    daily = backfill_rows(spark, data_dir, data_threshold)
    return R.referral_share(daily.withColumn("date", F.make_date("year", "month", "day")))


def uncounted_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring hosts that the platform rules don't count, every language, to notice new or renamed platforms."""
    log = scan_request_rows(common.requests(spark, data_dir))
    return R.uncounted_referers(R.human_article_views(log, settings.ALL_LANGS))
