"""Jobs of the listing studies: revision lookups, edit and revert counts, watchers, bootstrap intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions import dates as DTF
from trafficlens.jobs import common
from trafficlens.operators import page_info as PI
from trafficlens.operators import restrictions as RS
from trafficlens.operators import revisions as RV
from trafficlens.operators import stored_reports as SR
from trafficlens.operators.bootstrap import bootstrap_mean_ci as ci_of
from trafficlens.operators.bootstrap import poisson_bootstrap_ci as poisson_ci_of
from trafficlens.operators.indexing import broadcast_if_small
from trafficlens.plans import edit_study as P4
from trafficlens.plans import listing_controls as LC
from trafficlens.plans import reverted_views
from trafficlens.plans import watcher_study as P6
from trafficlens.plans.edit_control import edit_study_control as edit_study_control_of
from trafficlens.plans.edits_by_platform import edits_by_platform as edits_by_platform_of
from trafficlens.plans.editor_response import editor_response as editor_response_of
from trafficlens.session import run_dir
from trafficlens.sources import files as FS
from trafficlens.sources.tables import LISTED_PAGES


def _pages(spark, data_dir):
    return P4.listed_cohort(common.listed_pages(spark, data_dir))


def _cohort_revs(spark, data_dir):
    return P4.cohort_revisions(_pages(spark, data_dir), common.revisions(spark, data_dir))


def _bounds(spark, data_dir, days=settings.STUDY_DAYS):
    return RV.study_window_bounds(_pages(spark, data_dir), _cohort_revs(spark, data_dir), days)


def _between(spark, data_dir, days=settings.STUDY_DAYS):
    return RV.revisions_between(_bounds(spark, data_dir, days), _cohort_revs(spark, data_dir))


def revision_as_of(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS) -> DataFrame:
    """Latest revision at 00:00 of first_date - days, first_date and first_date + days, per listed page."""
    pages = _pages(spark, data_dir)
    probes = pages.select("pageid", F.explode(F.array(
        DTF.midnight(F.date_sub("first_date", days)), DTF.midnight("first_date"),
        DTF.midnight(F.date_add("first_date", days)))).alias("probe_time"))
    return RV.revision_as_of(broadcast_if_small(probes), _cohort_revs(spark, data_dir))


def study_window_bounds(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS) -> DataFrame:
    return _bounds(spark, data_dir, days)


def revisions_between(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS) -> DataFrame:
    return _between(spark, data_dir, days).select("pageid", "revid", "ts", "sha1")


def revision_history(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS) -> DataFrame:
    return RV.revision_history(_pages(spark, data_dir), _between(spark, data_dir, days))


def first_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.first_revision(RV.distinct_revisions(common.revisions(spark, data_dir)))


def check_revision_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.check_revision_order(RV.distinct_revisions(common.revisions(spark, data_dir)))


def identity_reverts(spark: SparkSession, data_dir: str, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    revs = RV.distinct_revisions(common.revisions(spark, data_dir))
    return RV.identity_reverts(revs, radius).select("page_id", "revid", "is_revert", "reverted_to")


def page_edit_metrics(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS,
                      radius: int = settings.REVERT_RADIUS) -> DataFrame:
    return P4.edit_metrics(common.listed_pages(spark, data_dir), common.revisions(spark, data_dir), days, radius)


def edits_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_edit_metrics(spark, data_dir).select("pageid", "edits_before", "edits_after")


def reverts_before_after(spark: SparkSession, data_dir: str, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    return page_edit_metrics(spark, data_dir, radius=radius).select("pageid", "reverts_before", "reverts_after")


def save_study_table(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS) -> DataFrame:
    """Write the study table (bounds and nested histories) to the shared folder and read it back."""
    table = P4.study_table(_pages(spark, data_dir), _cohort_revs(spark, data_dir), days)
    return FS.save_study_table(table, f"{run_dir(spark, 'study_table')}/table")


def _cohort(spark, data_dir, cohort):
    return spark.read.schema(LISTED_PAGES).parquet(cohort) if cohort else common.listed_pages(spark, data_dir)


def edit_study(spark: SparkSession, data_dir: str, cohort: str | None = None) -> DataFrame:
    """Mean and 99% bootstrap interval of edits and reverts before and after first listing.

    ``cohort`` is the path of a stored cohort to study instead of the listed pages.
    """
    return P4.edit_study(_cohort(spark, data_dir, cohort), common.revisions(spark, data_dir),
                         run_dir(spark, "edit_study"))


def watcher_change(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = PI.flatten_page_info(common.page_info_responses(spark, data_dir))
    return P6.watcher_change(common.listed_pages(spark, data_dir), entries)


def watcher_study(spark: SparkSession, data_dir: str, cohort: str | None = None) -> DataFrame:
    entries = PI.flatten_page_info(common.page_info_responses(spark, data_dir))
    return P6.watcher_study(_cohort(spark, data_dir, cohort), entries)


def editor_response(spark: SparkSession, data_dir: str, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Hours from each page's first listing to its first edit, first revert and first new protection."""
    changes = RS.scan_changes(common.changes(spark, data_dir), since=(0, 0))
    return editor_response_of(common.listed_pages(spark, data_dir), common.revisions(spark, data_dir), changes, radius)


def edit_study_control(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS,
                       radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Change in edits and reverts of listed pages against that of never-listed pages over the same weeks."""
    return edit_study_control_of(common.listed_pages(spark, data_dir), common.revisions(spark, data_dir), days, radius)


def edits_by_platform(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Change in edits and reverts after articles first appear in the stored reports, for each platform."""
    rows = SR.report_rows(common.report_lines(spark, data_dir).where(F.col("lang") == lang))
    return edits_by_platform_of(rows, common.revisions(spark, data_dir))


def watcher_study_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gain in watchers of listed pages against never-listed pages of similar size."""
    entries = PI.flatten_page_info(common.page_info_responses(spark, data_dir))
    return LC.watcher_study_control(common.listed_pages(spark, data_dir), entries)


def protection_study_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often pages get protected after listing, against never-listed pages over the same weeks."""
    return LC.protection_study_control(common.listed_pages(spark, data_dir), common.revisions(spark, data_dir),
                                       RS.scan_restriction_dump(common.dump_lines(spark, data_dir)), common.changes(spark, data_dir))


def views_of_reverted_edits(spark: SparkSession, data_dir: str, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """How many readers saw what each identity revert undid, before and after the article was listed."""
    return reverted_views.views_of_reverted_edits(common.revisions(spark, data_dir), common.hourly(spark, data_dir),
                                                  common.listed_pages(spark, data_dir), radius=radius)


def bootstrap_mean_ci(spark: SparkSession, data_dir: str, alpha: float = settings.ALPHA,
                      resamples: int = settings.RESAMPLES, seed: int = settings.SEED) -> DataFrame:
    """Mean watchers at listing with a seeded percentile bootstrap interval."""
    values = common.listed_pages(spark, data_dir).select("pageid", "watchers").dropDuplicates(["pageid"])
    return ci_of(values, "pageid", ["watchers"], alpha, resamples, seed).select("n", "mean", "lo", "hi")


def poisson_bootstrap_ci(spark: SparkSession, data_dir: str, alpha: float = settings.ALPHA,
                         resamples: int = settings.RESAMPLES, seed: int = settings.SEED) -> DataFrame:
    """Poisson-bootstrap interval of the mean edits after listing."""
    metrics = page_edit_metrics(spark, data_dir)
    return poisson_ci_of(metrics, "pageid", "edits_after", alpha, resamples, seed)


def shift_date(spark: SparkSession, data_dir: str, days: int = settings.STUDY_DAYS) -> DataFrame:
    """Listing dates shifted by -days, +days and one calendar month, as midnight UTC texts."""
    texts = common.listed_pages(spark, data_dir).select("first_date").distinct()
    d = DTF.underscore_date("first_date")
    return texts.select(
        "first_date",
        DTF.midnight_utc_text(F.date_sub(d, days)).alias("two_weeks_prior"),
        DTF.midnight_utc_text(F.date_add(d, days)).alias("two_weeks_later"),
        DTF.midnight_utc_text(F.add_months(d, 1)).alias("one_month_later"))
