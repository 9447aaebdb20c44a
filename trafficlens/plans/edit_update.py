"""The edit study kept up to date: each run starts from what the last one saved and reads only what is new.

A run saves the study table and, for every page, the revisions that a later window may still need. For a
listed page that is its window from its first bound on; a page that may yet be listed has its latest weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.dates import midnight
from trafficlens.operators import revisions as RV
from trafficlens.operators.indexing import broadcast_if_small
from trafficlens.plans.edit_study import METRICS, summarize
from trafficlens.sources.files import save_study_table

STUDY_COLUMNS = ["pageid", "first_date", *METRICS]


def needed_revisions(pages: DataFrame, revisions: DataFrame, until, days: int = settings.STUDY_DAYS) -> DataFrame:
    """Revisions that the window of a listed page, or of one first listed on ``until`` or later, may hold.

    These are the page's revisions from the one current ``days`` before (first) listing on, by revision id.
    """
    start = midnight(F.date_sub(F.coalesce("first_date", F.lit(until).cast("date")), days))
    dated = revisions.join(pages.select(F.col("pageid").alias("page_id"), "first_date"), "page_id", "left")
    current = F.max(F.when(F.col("ts") <= start, F.struct("ts", "revid")))["revid"]
    least = dated.groupBy("page_id").agg(
        F.least(current, F.min(F.when(F.col("ts") > start, F.col("revid")))).alias("least"))
    return revisions.join(least, "page_id").where(F.col("revid") >= F.col("least")).select(*revisions.columns)


def update_edit_study(listed: DataFrame, revisions: DataFrame, work: str, until, previous: str | None = None,
                      days: int = settings.STUDY_DAYS, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Edits and reverts around first listing of every page listed so far, with ``changed`` since the last run.

    ``listed`` and ``revisions`` are what came since the run that saved the folder ``previous``, or all there is
    for a first run; pages and revisions that are known already don't matter. Pages listed later must have a first
    day of ``until`` or after. Saved in the new folder ``work``: ``study_table`` (what is returned), ``revisions`` and
    ``statistics``, the study's means and intervals. Only pages with something new are counted anew.
    """
    spark = listed.sparkSession
    pages, known = RV.cohort(listed), None
    if previous:
        known = spark.read.parquet(f"{previous}/study_table")
        pages = pages.join(known, "pageid", "left_anti")
        kept = spark.read.parquet(f"{previous}/revisions")
        touched = revisions.select(F.col("page_id").alias("pageid")).distinct()
        # A page with new revisions keeps its day; an untouched one keeps its counts as well.
        pages = pages.union(known.select("pageid", "first_date").join(touched, "pageid", "left_semi"))
        revisions = kept.unionByName(revisions.select(*kept.columns))
    pages = broadcast_if_small(save_study_table(pages, f"{work}/counted_pages"))
    every = pages if known is None else pages.union(known.select("pageid", "first_date")).distinct()
    revisions = save_study_table(needed_revisions(every, RV.distinct_revisions(revisions), until, days), f"{work}/revisions")

    bounds = broadcast_if_small(RV.study_window_bounds(pages, revisions, days))
    counted = RV.page_edit_metrics(pages, RV.revisions_between(bounds, revisions), radius)
    if known is None:
        table = counted.withColumn("changed", F.lit(True))
    else:
        before = known.select("pageid", F.struct(*METRICS).alias("before"))
        table = counted.join(before, "pageid", "left").withColumn(
            "changed", F.col("before").isNull() | ~F.col("before").eqNullSafe(F.struct(*METRICS))).drop("before")
        table = table.union(known.join(pages, "pageid", "left_anti").select(*STUDY_COLUMNS, F.lit(False)))
    table = save_study_table(table, f"{work}/study_table")
    summarize(table, METRICS).write.parquet(f"{work}/statistics")
    return table
