"""Controlled edit study: listed pages against never-listed pages over the same weeks.

Activity on the whole wiki rises and falls. For each listing day, the change in edits and reverts of
the pages listed then is compared with that of all never-listed pages, taken as if listed that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlens import settings
from trafficlens.functions.dates import midnight
from trafficlens.operators import revisions as RV
from trafficlens.operators.indexing import with_row_index
from trafficlens.plans.edit_study import listed_cohort
from trafficlens.session import ensure_checkpoint_dir

METRICS = ["edits", "reverts"]


def window_bounds(revisions: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """Bounds of the study window of each page for each of ``dates`` from its ``first`` to its ``last``.

    A revision is current from the first midnight at or after it until the next one takes over. Only the last
    revision before each midnight matters, so a page's window holds one row for each calendar day at most. The
    days on which its revisions are current don't overlap, so a page has each of the dates once.
    """
    day = F.to_date("ts")
    since = F.when(F.col("ts") == midnight(day), day).otherwise(F.date_add(day, 1))
    current = revisions.groupBy("page_id", since.alias("since")).agg(
        F.max(F.struct("ts", "revid"))["revid"].alias("revid"), F.first("first").alias("first"), F.first("last").alias("last"))
    until = F.lead("since").over(Window.partitionBy("page_id").orderBy("since"))

    def dates_at(shift: int):
        start = F.greatest("first", F.date_sub("since", shift))
        end = F.least("last", F.date_sub("until", shift + 1))  # without a next revision, the last date
        days_current = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
        return F.transform(days_current, lambda date: F.struct(date.alias("first_date"), F.lit(shift < 0).alias("opens")))

    found = current.withColumn("until", until).select(
        F.col("page_id").alias("pageid"), "revid", F.explode(F.concat(dates_at(-days), dates_at(days))).alias("at"))
    found = found.select("pageid", "revid", "at.*").join(F.broadcast(dates), "first_date", "left_semi")
    return found.groupBy("pageid", "first_date").agg(
        F.max(F.when(F.col("opens"), F.col("revid"))).alias("revid_two_weeks_prior"),
        F.max(F.when(~F.col("opens"), F.col("revid"))).alias("revid_two_weeks_later"))


def revisions_in_windows(bounds: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each window's revisions, from bound to bound by revision id.

    A page may have thousands of windows. Its revisions are numbered, so a window is a run of numbers, and a
    revision meets only the windows that hold it.
    """
    numbered = with_row_index(revisions.select(F.col("page_id").alias("pageid"), "revid", "ts", "sha1"),
                              [F.col("pageid"), F.col("revid")], "n")
    ends = bounds.where("revid_two_weeks_prior <= revid_two_weeks_later")
    for end, revid in (("start", "revid_two_weeks_prior"), ("end", "revid_two_weeks_later")):
        ends = ends.join(numbered.select("pageid", F.col("revid").alias(revid), F.col("n").alias(end)), ["pageid", revid])
    places = ends.select("first_date", F.explode(F.sequence("start", "end")).alias("n"))
    return numbered.join(places, "n").select("pageid", "first_date", "revid", "ts", "sha1")


def edit_changes(pages: DataFrame, revisions: DataFrame, dates: DataFrame, days: int = settings.STUDY_DAYS,
                 radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Edits and reverts after minus before each date: listed pages for their own, all others for each of ``dates``.

    Pages without a history around a date, or with a checksum missing there, are left out.
    """
    span = dates.agg(F.min("first_date"), F.max("first_date")).first()
    listed = pages.select(F.col("pageid").alias("page_id"), "first_date", F.lit(True).alias("listed"))
    own = [F.when(F.col("listed"), F.col("first_date")).otherwise(F.lit(day).cast("date")).alias(name)
           for name, day in zip(("first", "last"), span)]
    revs = RV.distinct_revisions(revisions).join(listed, "page_id", "left").select(*revisions.columns, *own).checkpoint()
    bounds = window_bounds(revs, dates, days)
    metrics = RV.page_edit_metrics(bounds.select("pageid", "first_date"), revisions_in_windows(bounds, revs), radius)
    return (metrics.where(F.col("edits_after").isNotNull())
            .join(pages.select("pageid", F.lit(True).alias("listed")), "pageid", "left")
            .select("pageid", "first_date", F.coalesce("listed", F.lit(False)).alias("listed"),
                    *((F.col(f"{m}_after") - F.col(f"{m}_before")).alias(m) for m in METRICS)))


def edit_study_control(listed: DataFrame, revisions: DataFrame, days: int = settings.STUDY_DAYS,
                       radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Mean change of listed and of never-listed pages for each listing day and metric, and their difference.

    Cohort 'all' averages the days that have both kinds of pages, weighted by their listed pages.
    """
    ensure_checkpoint_dir(listed.sparkSession)
    pages = listed_cohort(listed)
    days_listed = pages.select("first_date").where(F.col("first_date").isNotNull()).distinct()
    changes = edit_changes(pages, revisions, days_listed, days, radius).checkpoint()

    by_metric = changes.select("pageid", "first_date", "listed", F.explode(F.create_map(
        *(x for m in METRICS for x in (F.lit(m), F.col(m))))).alias("metric", "change"))
    means = by_metric.groupBy("first_date", "metric").agg(
        F.count_if("listed").alias("n_listed"), F.count_if(~F.col("listed")).alias("n_control"),
        F.avg(F.when(F.col("listed"), F.col("change"))).alias("mean_listed"),
        F.avg(F.when(~F.col("listed"), F.col("change"))).alias("mean_control"))
    metrics = F.explode(F.array(*map(F.lit, METRICS))).alias("metric")
    cohorts = (days_listed.select("first_date", metrics).join(means, ["first_date", "metric"], "left")
               .fillna(0, ["n_listed", "n_control"])
               .withColumn("effect", F.col("mean_listed") - F.col("mean_control")).checkpoint())

    compared = cohorts.where(F.col("effect").isNotNull())
    n_control = changes.where(~F.col("listed")).join(
        F.broadcast(compared.select("first_date").distinct()), "first_date", "left_semi").agg(
        F.countDistinct("pageid").alias("n_control"))
    names = listed.sparkSession.range(1).select(metrics)
    overall = compared.groupBy("metric").agg(F.sum("n_listed").alias("n_listed"), *(
        (F.sum(F.col(c) * F.col("n_listed")) / F.sum("n_listed")).alias(c)
        for c in ("mean_listed", "mean_control", "effect")))
    overall = (names.join(overall, "metric", "left").fillna(0, ["n_listed"]).join(F.broadcast(n_control))
               .withColumn("cohort", F.lit("all")))
    columns = ["cohort", "metric", "n_listed", "n_control", "mean_listed", "mean_control", "effect"]
    return (cohorts.withColumn("cohort", F.date_format("first_date", "yyyy-MM-dd")).select(columns)
            .union(overall.select(columns)))
