"""Watcher study: how much did listed pages' watcher counts grow since their first listing?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.operators import page_info as PI
from trafficlens.plans.edit_study import summarize

MEASURES = ["watchers", "visitingwatchers"]


def watcher_change(listed: DataFrame, entries: DataFrame, lang: str = "en") -> DataFrame:
    """Watchers at listing, now, and the change, for both measures; 0 stands for hidden or absent counts now."""
    then = listed.select("pageid", "watchers", "visitingwatchers").dropDuplicates(["pageid"])
    now = PI.newest_entries(entries.where(F.col("lang") == lang)).select(
        F.col("page_id").alias("pageid"),
        F.col("watchers").alias("w_now"), F.col("visitingwatchers").alias("v_now"), "missing")
    j = then.join(now, "pageid", "left")
    w_now = F.coalesce(F.col("w_now"), F.lit(0)).cast("bigint")
    v_now = F.coalesce(F.col("v_now"), F.lit(0)).cast("bigint")
    return j.select(
        "pageid",
        F.col("watchers").alias("watchers_then"), w_now.alias("watchers_now"),
        (w_now - F.col("watchers")).alias("watchers_change"),
        F.col("visitingwatchers").alias("visiting_then"), v_now.alias("visiting_now"),
        (v_now - F.col("visitingwatchers")).alias("visiting_change"),
    )


def watcher_study(listed: DataFrame, entries: DataFrame, alpha: float = settings.ALPHA,
                  resamples: int = settings.RESAMPLES, seed: int = settings.SEED) -> DataFrame:
    """Mean and bootstrap interval of the change in watchers and visiting watchers."""
    changes = watcher_change(listed, entries).select(
        "pageid", F.col("watchers_change").alias("watchers"), F.col("visiting_change").alias("visitingwatchers"))
    return summarize(changes, MEASURES, "pageid", alpha, resamples, seed, name_col="measure")
