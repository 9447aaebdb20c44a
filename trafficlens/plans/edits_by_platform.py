"""What each platform's attention brings: the change in edits and reverts after articles are first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.dates import midnight
from trafficlens.operators.stored_reports import platform_debuts
from trafficlens.plans.edit_study import edit_metrics


def edits_by_platform(rows: DataFrame, revisions: DataFrame, days: int = settings.STUDY_DAYS,
                      radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Mean change in edits and reverts of the pages that first appeared through each platform in report ``rows``.

    A page counts for every platform that it is reported from on its first day. Pages without a whole history
    around that day, or whose weeks after it reach beyond the latest revision, are left out.
    """
    debuts = platform_debuts(rows)
    cohort = debuts.select("pageid", F.date_format("first_date", "yyyy_MM_dd").alias("first_date")).distinct()
    known_until = revisions.agg(F.max("ts")).first()[0]
    over = midnight(F.date_add("first_date", days)) <= F.lit(known_until).cast("timestamp_ntz")
    changes = edit_metrics(cohort, revisions, days, radius).where(F.col("edits_after").isNotNull() & over).select(
        "pageid", *((F.col(f"{m}_after") - F.col(f"{m}_before")).alias(m) for m in ("edits", "reverts")))
    found = debuts.join(changes, "pageid").groupBy("source").agg(
        F.count("*").alias("n_pages"), F.sum("sviews").alias("sviews"),
        F.avg("edits").alias("edits_change"), F.avg("reverts").alias("reverts_change"))
    return rows.select("source").distinct().join(found, "source", "left").fillna(0, ["n_pages", "sviews"])
