"""Editor response: how soon a page is edited, reverted and protected after its first listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.dates import event_day, event_instant, midnight
from trafficlens.operators.revisions import identity_reverts
from trafficlens.plans.edit_study import cohort_revisions, listed_cohort


def _hours(since: Column, until: str) -> Column:
    return F.timestamp_diff("MICROSECOND", since, F.col(until)) / 3.6e9


def first_protections(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """The first change after each page's listing day that leaves some restriction in place."""
    levels = F.map_values(F.from_json("page_restrictions", "map<string,string>"))
    protects = F.exists(levels, lambda level: F.coalesce(level != "", F.lit(False)))
    events = changes.where(protects).select(
        F.col("page_id").alias("pageid"), event_instant("log_timestamp").alias("at"), event_day("log_timestamp").alias("day"))
    return (events.join(pages, "pageid").where(F.col("day") > F.col("first_date"))
            .groupBy("pageid").agg(F.min("at").alias("protected")))


def editor_response(listed: DataFrame, revisions: DataFrame, changes: DataFrame,
                    radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Hours from 00:00 of each listed page's first day to its next edit, revert and protection; NULL if none came.

    Reverts are found over the page's whole history, so one may restore content from before the listing.
    ``changes`` comes from :func:`trafficlens.operators.restrictions.scan_changes`.
    """
    pages = listed_cohort(listed)
    flagged = identity_reverts(cohort_revisions(pages, revisions), radius).withColumnRenamed("page_id", "pageid")
    edits = (flagged.join(pages, "pageid").where(F.col("ts") >= midnight("first_date"))
             .groupBy("pageid").agg(F.min("ts").alias("edited"), F.min(F.when(F.col("is_revert"), F.col("ts"))).alias("reverted")))
    start = midnight("first_date")
    return (pages.join(edits, "pageid", "left").join(first_protections(pages, changes), "pageid", "left")
            .select("pageid", "first_date", _hours(start, "edited").alias("hours_to_edit"),
                    _hours(start, "reverted").alias("hours_to_revert"),
                    _hours(start, "protected").alias("hours_to_protection")))
