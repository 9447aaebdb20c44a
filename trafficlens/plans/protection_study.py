"""Protection study: how do listed pages' access restrictions change after first listing?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.state import canonical_entries
from trafficlens.functions.text import count_share_label
from trafficlens.operators import restrictions as RS
from trafficlens.operators.revisions import cohort

DIRECTIONS = ("same", "increased", "decreased")


def start_dump(lines: DataFrame):
    """The earliest dump date, whose snapshot is the base of every state."""
    return lines.agg(F.min("dump_date")).first()[0]


def page_states(listed: DataFrame, tuples: DataFrame, changes: DataFrame, first_dump,
                wiki: str = settings.CHANGES_WIKI, since=settings.CHANGES_SINCE) -> DataFrame:
    """Entry arrays of each listed page's state at and after its first listing."""
    unexpired = RS.unexpired_restrictions(tuples.where(F.col("dump_date") == F.lit(first_dump)), listed)
    snapshot = RS.last_levels(unexpired)
    entries = RS.change_entries(RS.scan_changes(changes, wiki, since))
    return RS.replay_states(cohort(listed), snapshot, entries)


def study_rows(states: DataFrame) -> DataFrame:
    """Per listed page: canonical states, direction, and canonical added and removed entries."""
    diff = RS.state_diff(states)
    return diff.select(
        "pageid", "first_date",
        canonical_entries("at_start").alias("at_start"),
        canonical_entries("after_post").alias("after_post"),
        RS.direction(F.col("at_start"), F.col("after_post")).alias("direction"),
        canonical_entries("added").alias("added"),
        canonical_entries("removed").alias("removed"),
    )


def state_frequencies(study: DataFrame, n_pages: int) -> DataFrame:
    """Pages per whole canonical state (NULL for no state), at and after listing, with shares."""
    phases = study.select(F.lit("at_start").alias("phase"), F.col("at_start").alias("state")).unionByName(
        study.select(F.lit("after_post").alias("phase"), F.col("after_post").alias("state")))
    return phases.groupBy("phase", "state").agg(F.count(F.lit(1)).alias("n")).select(
        "phase", "state", "n", (F.col("n") / F.lit(n_pages)).alias("share"))


def protection_direction(spark: SparkSession, study: DataFrame, n_pages: int) -> DataFrame:
    """Exactly three rows (same, increased, decreased) with counts, shares and 'n (share)' labels."""
    labels = spark.createDataFrame([(d,) for d in DIRECTIONS], "direction string")
    counts = study.groupBy("direction").agg(F.count(F.lit(1)).alias("n"))
    j = labels.join(counts, "direction", "left").select(
        "direction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    share = (F.col("n") / F.lit(n_pages)) if n_pages else F.lit(0.0)
    return j.select("direction", "n", share.alias("share")).withColumn(
        "label", count_share_label("n", "share"))


def protection_diff_counts(study: DataFrame, n_pages: int) -> DataFrame:
    """Unchanged pages (always one row), and pages per distinct added and removed entry set, with shares."""
    unchanged = study.agg(
        F.count_if(F.col("added").isNull() & F.col("removed").isNull()).alias("n")).select(
        F.lit("unchanged").alias("kind"), F.lit(None).cast("string").alias("entries"), "n")
    added = study.where(F.col("added").isNotNull()).groupBy(F.col("added").alias("entries")).agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("added").alias("kind"), "entries", "n")
    removed = study.where(F.col("removed").isNotNull()).groupBy(F.col("removed").alias("entries")).agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("removed").alias("kind"), "entries", "n")
    share = (F.col("n") / F.lit(n_pages)) if n_pages else F.lit(0.0)
    return unchanged.unionByName(added).unionByName(removed).select("kind", "entries", "n", share.alias("share"))


def protection_study(spark: SparkSession, listed: DataFrame, lines: DataFrame, changes: DataFrame,
                     work: str | None = None) -> DataFrame:
    """Per-page protection table; with ``work``, also saves the level, state, direction and diff summaries."""
    tuples = RS.scan_restriction_dump(lines)
    first = start_dump(lines)
    study = study_rows(page_states(listed, tuples, changes, first))
    if work:
        study.write.parquet(f"{work}/pages")
        study = spark.read.parquet(f"{work}/pages")
        n_pages = study.count()
        RS.level_counts(RS.unexpired_restrictions(tuples, listed)).write.parquet(
            f"{work}/level_counts")
        state_frequencies(study, n_pages).write.parquet(f"{work}/state_frequencies")
        protection_direction(spark, study, n_pages).write.parquet(f"{work}/direction")
        protection_diff_counts(study, n_pages).write.parquet(f"{work}/diff_counts")
    return study
