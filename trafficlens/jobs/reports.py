"""Jobs that build, store and render the daily platform-traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions import dates as DTF
from trafficlens.functions import text as TX
from trafficlens.jobs import common
from trafficlens.jobs.referrals import backfill_rows
from trafficlens.operators import page_info as PI
from trafficlens.operators import reports as RP
from trafficlens.operators import stored_reports as SR
from trafficlens.plans import daily_report as P2
from trafficlens.session import run_dir
from trafficlens.sources import daily_table as DT
from trafficlens.sources import files as FS
from trafficlens.sources.logs import as_date, latest_day, partition_date


def _daily(spark, data_dir, data_threshold=settings.DATA_THRESHOLD, langs=settings.ALL_LANGS):
    return P2.with_date(backfill_rows(spark, data_dir, data_threshold, langs))


def page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return PI.flatten_page_info(common.page_info_responses(spark, data_dir))


def privacy_filter(spark: SparkSession, data_dir: str, threshold: int = settings.PRIVACY_THRESHOLD,
                   floor: int = settings.PRIVACY_FLOOR) -> DataFrame:
    RP.check_privacy_threshold(threshold, floor)
    return RP.privacy_filter(_daily(spark, data_dir), threshold, floor)


def platform_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.platform_views(_daily(spark, data_dir))


def day_over_day(spark: SparkSession, data_dir: str, privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                 floor: int = settings.PRIVACY_FLOOR) -> DataFrame:
    RP.check_privacy_threshold(privacy_threshold, floor)
    return RP.day_over_day(_daily(spark, data_dir), privacy_threshold, floor)


def enrich_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    dod = day_over_day(spark, data_dir)
    return RP.enrich_page_info(dod, page_entries(spark, data_dir)).select(*RP.REPORT_COLUMNS)


def report_rows(spark: SparkSession, data_dir: str, data_threshold: int = settings.DATA_THRESHOLD,
                privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                floor: int = settings.PRIVACY_FLOOR, langs=settings.ALL_LANGS) -> DataFrame:
    """Report rows for every day of the log and every language, or those named, computed without storing them."""
    RP.check_privacy_threshold(privacy_threshold, floor)
    daily = _daily(spark, data_dir, data_threshold, langs)
    return P2.reports(daily, page_entries(spark, data_dir), privacy_threshold, floor)


def daily_report(spark: SparkSession, data_dir: str, day=None, lang: str = "en",
                 data_threshold: int = settings.DATA_THRESHOLD,
                 privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                 floor: int = settings.PRIVACY_FLOOR, folder: str | None = None, table: str | None = None) -> DataFrame:
    """One language's report for a day (the most recent by default), written as TSV and returned.

    With ``table``, the name of a stored daily table, the report comes from there and the request log isn't read.
    """
    RP.check_privacy_threshold(privacy_threshold, floor)
    entries = page_entries(spark, data_dir)
    if table:
        stored = spark.table(table)
        day = as_date(day) if day is not None else latest_day(stored)
        rows = P2.reports(DT.scan_daily(stored, day, lang), entries, privacy_threshold, floor).where(F.col("date") == F.lit(day))
    else:
        req = common.requests(spark, data_dir)
        day = as_date(day) if day is not None else latest_day(req)
        rows = P2.daily_report(req, common.hourly(spark, data_dir), entries, day, lang, data_threshold,
                               privacy_threshold, floor)
    folder = folder or run_dir(spark, "reports")
    FS.write_report_tsv(rows, folder, spark.createDataFrame([(lang, day)], "lang string, date date"))
    return FS.read_report_tsv(spark, folder, day, lang).select(*RP.REPORT_COLUMNS)


def report_backfill(spark: SparkSession, data_dir: str, data_threshold: int = settings.DATA_THRESHOLD,
                    privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                    floor: int = settings.PRIVACY_FLOOR, folder: str | None = None) -> DataFrame:
    """Reports of every day and language in one job, one TSV folder per language and day."""
    rows = report_rows(spark, data_dir, data_threshold, privacy_threshold, floor)
    folder = folder or run_dir(spark, "reports")
    FS.write_report_tsv(rows, folder, _days_and_langs(spark, data_dir))
    return FS.read_reports(spark, folder).select(*RP.REPORT_COLUMNS)


def reports_from_daily_table(spark: SparkSession, data_dir: str, privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                             floor: int = settings.PRIVACY_FLOOR, folder: str | None = None) -> DataFrame:
    """Reports of every day and language of the stored daily table, one TSV folder for each; no log is read."""
    RP.check_privacy_threshold(privacy_threshold, floor)
    daily = P2.with_date(common.daily_traffic(spark, data_dir).distinct())
    rows = P2.reports(daily, page_entries(spark, data_dir), privacy_threshold, floor)
    folder = folder or run_dir(spark, "reports")
    FS.write_report_tsv(rows, folder, daily)
    return FS.read_reports(spark, folder).select(*RP.REPORT_COLUMNS)


def write_report_tsv(spark: SparkSession, data_dir: str, day=None, lang: str = "en",
                     folder: str | None = None) -> DataFrame:
    """Write one language-day report as TSV and return the data lines written."""
    req = common.requests(spark, data_dir)
    day = as_date(day) if day is not None else latest_day(req)
    folder = folder or run_dir(spark, "reports")
    daily_report(spark, data_dir, day, lang, folder=folder)
    return FS.report_lines(spark, folder, day, lang)


def read_report_tsv(spark: SparkSession, data_dir: str, day=None, lang: str = "en") -> DataFrame:
    """Write one language-day report and read it back with typed columns."""
    return daily_report(spark, data_dir, day, lang)


def rendered_report(spark: SparkSession, data_dir: str, day=None, lang: str = "en",
                    privacy_threshold: int = settings.PRIVACY_THRESHOLD, folder: str | None = None) -> DataFrame:
    """The wikitext document of one language-day report, rendered from its stored TSV.

    With ``folder``, where reports are stored, that of ``day`` is rendered as it is; else it is made first.
    """
    if folder:
        if day is None:
            raise ValueError("a stored report needs its day")
        day, report = as_date(day), FS.read_report_tsv(spark, folder, day, lang)
    else:
        day = as_date(day) if day is not None else latest_day(common.requests(spark, data_dir))
        report = daily_report(spark, data_dir, day, lang, privacy_threshold=privacy_threshold)
    return RP.render_report(report, day, lang, privacy_threshold)


def render_stored_reports(spark: SparkSession, data_dir: str,
                          privacy_threshold: int = settings.PRIVACY_THRESHOLD) -> DataFrame:
    """The wikitext page and edit summary of every stored report file, those without rows included."""
    lines = common.report_lines(spark, data_dir)
    days = lines.select("lang", F.col("report_date").alias("date")).distinct()
    docs = RP.assemble_report(days, SR.shown_rows(SR.report_rows(lines)), privacy_threshold)
    return docs.select("date", "lang", "n_rows", "doc", TX.report_summary_text("date").alias("summary"))


def _days_and_langs(spark, data_dir):
    req = common.requests(spark, data_dir)
    return req.select(partition_date().alias("date"), F.col("normalized_host_project").alias("lang")) \
        .where(F.col("lang").isNotNull()).distinct()


def assemble_report(spark: SparkSession, data_dir: str,
                    privacy_threshold: int = settings.PRIVACY_THRESHOLD) -> DataFrame:
    """Documents for every day and language of the log, including days without report rows."""
    report = report_rows(spark, data_dir, privacy_threshold=privacy_threshold)
    return RP.assemble_report(_days_and_langs(spark, data_dir), report, privacy_threshold)


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.rank_report(report_rows(spark, data_dir)).select(
        "date", "lang", "source", "page_id", "sviews", "rank")


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = report_rows(spark, data_dir).select("date", "lang", "source", "page_id", "sviews")
    return RP.sort_report(report).select("pos", "date", "lang", "source", "page_id", "sviews")


def mask_small_counts(spark: SparkSession, data_dir: str,
                      privacy_threshold: int = settings.PRIVACY_THRESHOLD) -> DataFrame:
    masked = RP.mask_small_counts(report_rows(spark, data_dir, privacy_threshold=privacy_threshold),
                                  privacy_threshold)
    return masked.select("date", "lang", "source", "page_id", "yesterday_text", "total_text",
                         "watchers_text", "visiting_text")


def report_row(spark: SparkSession, data_dir: str,
               privacy_threshold: int = settings.PRIVACY_THRESHOLD) -> DataFrame:
    rows = RP.report_rows(report_rows(spark, data_dir, privacy_threshold=privacy_threshold), privacy_threshold)
    return rows.select("date", "lang", "source", "page_id", "rank", "row_text")


def _report_days(spark, data_dir):
    return common.requests(spark, data_dir).select(partition_date().alias("date")).distinct()


def report_header(spark: SparkSession, data_dir: str, title_phrase: str = TX.TITLE_PHRASE,
                  summary_phrase: str = TX.SUMMARY_PHRASE) -> DataFrame:
    """Header and edit summary of the report of every partition day."""
    return _report_days(spark, data_dir).select(
        "date",
        TX.report_header_text("date", title_phrase).alias("header"),
        TX.report_summary_text("date", summary_phrase).alias("summary"))


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded date parts of every partition day and of the day before it."""
    parts = DTF.date_parts("date")
    return _report_days(spark, data_dir).select("date", *[c.alias(n) for n, c in parts.items()])


def first_appearance(spark: SparkSession, data_dir: str, lang: str = "en",
                     data_threshold: int = settings.DATA_THRESHOLD,
                     privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                     floor: int = settings.PRIVACY_FLOOR) -> DataFrame:
    """Cohort of reported pages of one language: first report date and watchers on that day."""
    rows = report_rows(spark, data_dir, data_threshold, privacy_threshold, floor, [lang])
    return RP.first_appearance(rows.where(F.col("page_id").isNotNull()))


def flatten_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page entries of every valid stored response; invalid responses are set aside in the shared folder."""
    responses = common.page_info_responses(spark, data_dir)
    PI.invalid_responses(responses).write.parquet(run_dir(spark, "page_info_rejects"))
    return PI.flatten_page_info(responses).select(*PI.ENTRY_COLUMNS)


def page_info_upsert(spark: SparkSession, data_dir: str, batches: int = 2, dimension: str | None = None,
                     work: str | None = None) -> DataFrame:
    """Build the current page-info dimension by upserting the stored responses in fetch-time batches.

    Each batch is merged into the stored dimension, which is rewritten as a new version under ``work``, a
    new folder; invalid responses are set aside there with their response_id. The last version is
    ``{work}/current``; a later run continues from it if given its path as ``dimension``.
    """
    responses = common.page_info_responses(spark, data_dir)
    work = work or run_dir(spark, "page_info")
    PI.invalid_responses(responses).write.parquet(f"{work}/rejects")
    entries = PI.flatten_page_info(responses)
    fetch_days = sorted(r.d for r in responses.select(F.to_date("fetched_at").alias("d")).distinct().collect()
                        if r.d is not None)
    current = spark.read.parquet(dimension) if dimension else None
    per_batch = max(1, -(-len(fetch_days) // max(batches, 1)))
    # Without a response there is one empty batch, so that a version is always written.
    for i in range(0, max(len(fetch_days), 1), per_batch):
        first, last = fetch_days[i:i + per_batch][:1], fetch_days[i:i + per_batch][-1:]
        batch = entries.where(F.to_date("fetched_at").between(first[0], last[0])) if first else entries
        path = f"{work}/dimension/v{i // per_batch}" if i + per_batch < len(fetch_days) else f"{work}/current"
        PI.upsert_page_info(current, batch).write.parquet(path)
        current = spark.read.parquet(path)
    return current.select("lang", "page_id", "title", "watchers", "visitingwatchers", "missing", "fetched_at")


def cohort_from_reports(spark: SparkSession, data_dir: str, lang: str = "en", path: str | None = None) -> DataFrame:
    """The pages of one language's stored reports, compared with the listed pages.

    The reported pages are stored under ``path``, a new folder, in the columns of the listed pages;
    ``studies.edit_study`` and ``studies.watcher_study`` take that path as their ``cohort``.
    """
    path = path or f"{run_dir(spark, 'cohort')}/listed_pages.parquet"
    lines = common.report_lines(spark, data_dir).where(F.col("lang") == lang)
    SR.reported_pages(SR.report_rows(lines)).write.parquet(path)
    return SR.compare_cohorts(spark.read.parquet(path), common.listed_pages(spark, data_dir))


def listing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each article stayed in its language's stored reports: runs of days without a gap."""
    return SR.listing_episodes(SR.report_rows(common.report_lines(spark, data_dir)))


def platform_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which platforms attention passes to from those where it starts, how often and how soon."""
    return SR.platform_spread(SR.report_rows(common.report_lines(spark, data_dir)))
