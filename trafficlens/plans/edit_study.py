"""Edit study: do listed pages get more edits and reverts in the 14 days after first listing?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.text import interval_label
from trafficlens.operators import revisions as RV
from trafficlens.operators.bootstrap import bootstrap_mean_ci
from trafficlens.operators.indexing import broadcast_if_small
from trafficlens.session import ensure_checkpoint_dir
from trafficlens.sources.files import save_study_table

METRICS = ["edits_before", "edits_after", "reverts_before", "reverts_after"]


def listed_cohort(listed: DataFrame) -> DataFrame:
    """Distinct listed pages with parsed first dates, marked for broadcast when their count is small."""
    return broadcast_if_small(RV.cohort(listed))


def cohort_revisions(pages: DataFrame, revisions: DataFrame) -> DataFrame:
    """Distinct revisions of the cohort's pages only (a semi-join before any per-page work)."""
    keys = pages.select(F.col("pageid").alias("page_id"))
    return RV.distinct_revisions(revisions.join(keys, "page_id", "left_semi"))


def study_table(pages: DataFrame, revs: DataFrame, days: int = settings.STUDY_DAYS) -> DataFrame:
    """Window bounds of each listed page joined to its window history."""
    bounds = broadcast_if_small(RV.study_window_bounds(pages, revs, days))
    between = RV.revisions_between(bounds, revs)
    hist = RV.revision_history(pages, between).select("pageid", "history")
    return bounds.join(hist, "pageid", "left")


def metrics_from_study_table(table: DataFrame, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Per-page edit and revert counts from a (saved) study table's nested histories."""
    rows = table.select("pageid", "first_date", F.explode("history").alias("r")).select(
        "pageid", "first_date", "r.revid", "r.ts", "r.sha1")
    return RV.page_edit_metrics(table.select("pageid", "first_date"), rows, radius)


def edit_metrics(listed: DataFrame, revisions: DataFrame, days: int = settings.STUDY_DAYS,
                 radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Per listed page: edits and identity reverts before and after first listing (NULL without history)."""
    pages = listed_cohort(listed)
    ensure_checkpoint_dir(listed.sparkSession)
    revs = cohort_revisions(pages, revisions).checkpoint()
    bounds = broadcast_if_small(RV.study_window_bounds(pages, revs, days))
    return RV.page_edit_metrics(pages, RV.revisions_between(bounds, revs), radius)


def summarize(metrics: DataFrame, names: list[str], key: str = "pageid", alpha: float = settings.ALPHA,
              resamples: int = settings.RESAMPLES, seed: int = settings.SEED,
              name_col: str = "metric") -> DataFrame:
    """Mean, bootstrap bounds and 'mean [lo-hi]' label of each named column."""
    ci = bootstrap_mean_ci(metrics, key, names, alpha, resamples, seed)
    return ci.select(
        F.col("metric").alias(name_col), F.col("n_valid").alias("n_pages"), "mean", "lo", "hi",
        interval_label("mean", "lo", "hi").alias("label"))


def edit_study(listed: DataFrame, revisions: DataFrame, work: str, days: int = settings.STUDY_DAYS,
               radius: int = settings.REVERT_RADIUS, alpha: float = settings.ALPHA,
               resamples: int = settings.RESAMPLES, seed: int = settings.SEED) -> DataFrame:
    """Mean and bootstrap interval of the four per-page counts over all listed pages.

    Stores the cohort's revisions under ``work`` first, so that the whole table is read only once. Saves
    the study table (window bounds and nested histories) there as well, and reports revisions out of order
    instead of failing on them.
    """
    pages = listed_cohort(listed)
    revs = save_study_table(cohort_revisions(pages, revisions), f"{work}/revisions")
    RV.check_revision_order(revs).write.parquet(f"{work}/revision_order_problems")
    saved = save_study_table(study_table(pages, revs, days), f"{work}/study_table")
    metrics = metrics_from_study_table(saved, radius)
    return summarize(metrics, METRICS, "pageid", alpha, resamples, seed)
