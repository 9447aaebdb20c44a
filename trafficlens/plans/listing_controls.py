"""Control groups for the watcher and protection studies: never-listed pages over the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.dates import midnight, underscore_date
from trafficlens.operators import restrictions as RS
from trafficlens.operators import revisions as RV
from trafficlens.plans.watcher_study import MEASURES
from trafficlens.session import ensure_checkpoint_dir


def _weighted(column: str) -> Column:
    """Mean over groups, each of which weighs as much as it has listed pages."""
    return (F.sum(F.col(column) * F.col("n_listed")) / F.sum("n_listed")).alias(column)


def watcher_rates(listed: DataFrame, entries: DataFrame, lang: str = "en") -> DataFrame:
    """Watchers gained per day: ``pageid``, ``listed``, ``measure``, ``start`` count and ``rate``.

    Listed pages start from their counts at listing, others from their first lookup; both end with their latest.
    """
    def counts(columns: list) -> Column:
        return F.array(*(F.struct(F.lit(m).alias("measure"), c.cast("bigint").alias("n")) for m, c in zip(MEASURES, columns)))

    found = entries.where((F.col("lang") == lang) & ~F.coalesce("missing", F.lit(False))).select(
        F.col("page_id").alias("pageid"), F.col("fetched_at").alias("at"), "response_id",
        counts([F.coalesce(m, F.lit(0)) for m in MEASURES]).alias("counts"))
    lookup = F.struct("at", "response_id", "counts")
    ends = found.groupBy("pageid").agg(F.min(lookup).alias("first"), F.max(lookup).alias("end"))
    own = listed.dropDuplicates(["pageid"]).select(
        "pageid", F.struct(midnight(underscore_date("first_date")).alias("at"), counts([F.col(m) for m in MEASURES]).alias("counts")).alias("own"))
    both = ends.join(own, "pageid", "left").withColumn("listed", F.col("own").isNotNull())
    start = F.when(F.col("listed"), F.col("own")).otherwise(F.struct("first.at", "first.counts"))
    both = both.select("pageid", "listed", start.alias("start"), "end", F.explode(F.sequence(F.lit(0), F.lit(len(MEASURES) - 1))).alias("k"))
    n_start, n_end = (F.get(f"{side}.counts", "k")["n"] for side in ("start", "end"))
    days = F.timestamp_diff("SECOND", F.col("start.at"), F.col("end.at")) / 86400
    return both.where((days >= 1) & n_start.isNotNull()).select(
        "pageid", "listed", F.get("start.counts", "k")["measure"].alias("measure"), n_start.alias("start"),
        ((n_end - n_start) / days).alias("rate"))


def watcher_study_control(listed: DataFrame, entries: DataFrame, lang: str = "en") -> DataFrame:
    """Mean daily gain of listed and never-listed pages of similar size, by the ``digits`` of their first count.

    The row with 0 digits sums up the sizes that have both kinds of pages, weighted by their listed pages.
    """
    ensure_checkpoint_dir(listed.sparkSession)
    sizes = watcher_rates(listed, entries, lang).groupBy("measure", F.length(F.col("start").cast("string")).alias("digits")).agg(
        F.count_if("listed").alias("n_listed"), F.count_if(~F.col("listed")).alias("n_control"),
        F.avg(F.when(F.col("listed"), F.col("rate"))).alias("mean_listed"),
        F.avg(F.when(~F.col("listed"), F.col("rate"))).alias("mean_control"))
    sizes = sizes.withColumn("effect", F.col("mean_listed") - F.col("mean_control")).checkpoint()
    overall = sizes.where("effect is not null").groupBy("measure").agg(
        F.sum("n_listed").alias("n_listed"), F.sum("n_control").alias("n_control"),
        *map(_weighted, ("mean_listed", "mean_control", "effect")))
    names = listed.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    overall = names.join(overall, "measure", "left").fillna(0, ["n_listed", "n_control"]).withColumn("digits", F.lit(0))
    return sizes.union(overall.select(*sizes.columns))


def protections_after(pages: DataFrame, tuples: DataFrame, changes: DataFrame, later: DataFrame,
                      days: int = settings.STUDY_DAYS) -> DataFrame:
    """``protected`` on ``first_date``, and whether a page ``got`` protected in the ``days`` after it.

    ``pages`` may have a page with several dates. ``tuples`` are a dump's, ``changes`` and ``later`` the entries of change
    events that count for the state and for what follows. Pages in none of them give no row.
    """
    own = tuples.join(pages, tuples.pr_page == pages.pageid).where(
        RS.is_unexpired(F.col("pr_expiry"), F.date_format("first_date", "yyyyMMdd"))).select(
        "pageid", "first_date", F.col("pr_type").alias("type"), F.col("pr_level").alias("level"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("at"), F.lit("").alias("event_id"), "line_id", "pos").alias("ord"))
    changed = changes.join(pages, changes.page_id == pages.pageid).where("day <= first_date").select(
        "pageid", "first_date", "type", "level",
        F.struct(F.lit(1).alias("src"), "at", "event_id", F.lit(0).cast("bigint").alias("line_id"), F.lit(0).alias("pos")).alias("ord"))
    state = own.union(changed).groupBy("pageid", "first_date", "type").agg(F.max_by("level", "ord").alias("level"))
    protected = state.where("level != ''").select("pageid", "first_date", F.lit(True).alias("protected"), F.lit(False).alias("got"))
    soon = later.join(pages, later.page_id == pages.pageid).where(
        (F.col("day") > F.col("first_date")) & (F.col("day") <= F.date_add("first_date", days)) & (F.col("level") != ""))
    return protected.union(soon.select("pageid", "first_date", F.lit(False), F.lit(True))).groupBy("pageid", "first_date").agg(
        F.bool_or("protected").alias("protected"), F.bool_or("got").alias("got"))


def protection_study_control(listed: DataFrame, revisions: DataFrame, tuples: DataFrame, changes: DataFrame,
                             days: int = settings.STUDY_DAYS) -> DataFrame:
    """Share of unprotected pages that get protected after listing, beside never-listed pages as if listed that day.

    Only pages that a dump or a change names are looked at one by one; the others are counted. Cohort 'all' averages
    the days that have both kinds of pages, weighted by their listed pages.
    """
    ensure_checkpoint_dir(listed.sparkSession)
    pages = RV.cohort(listed).where("first_date is not null")
    dates = pages.select("first_date").distinct()
    state, later = (RS.change_entries(RS.scan_changes(changes, **since)) for since in ({}, {"since": (0, 0)}))
    start = tuples.agg(F.min("dump_date")).first()[0]
    tuples = tuples.where(F.col("dump_date") == F.lit(start))
    others = revisions.select(F.col("page_id").alias("pageid")).distinct().join(listed, "pageid", "left_anti").checkpoint()
    n_others = others.count()
    named = tuples.select(F.col("pr_page").alias("pageid")).union(later.select("page_id")).distinct().join(others, "pageid", "left_semi")
    # Listing days are calendar days, so each named page meets a short list of them.
    as_if = named.join(dates.agg(F.collect_set("first_date").alias("dates"))).select("pageid", F.explode("dates").alias("first_date"))
    kinds = pages.withColumn("listed", F.lit(True)).union(as_if.withColumn("listed", F.lit(False)))
    found = kinds.join(protections_after(kinds, tuples, state, later, days), ["pageid", "first_date"], "left").fillna(
        False, ["protected", "got"]).checkpoint()

    def free(listed_too: bool) -> Column:
        return (F.col("listed") == F.lit(listed_too)) & ~F.col("protected")

    by_day = found.groupBy("first_date").agg(
        F.count_if(free(True)).alias("n_listed"),
        (F.lit(n_others) - F.count_if(~F.col("listed") & F.col("protected"))).alias("n_control"),
        F.count_if(free(True) & F.col("got")).alias("got_listed"), F.count_if(free(False) & F.col("got")).alias("got_control"))
    by_day = by_day.select("first_date", "n_listed", "n_control", *(
        F.try_divide(f"got_{kind}", f"n_{kind}").alias(f"share_{kind}") for kind in ("listed", "control"))).withColumn(
        "effect", F.col("share_listed") - F.col("share_control")).checkpoint()
    compared = by_day.where("effect is not null")
    # A page protected on every compared day is never in the control group.
    always = (found.where(~F.col("listed")).join(F.broadcast(compared.select("first_date")), "first_date", "left_semi")
              .groupBy("pageid").agg(F.bool_and("protected").alias("always")).agg(F.count_if("always").alias("n")))
    overall = compared.agg(F.count("*").alias("days"), F.coalesce(F.sum("n_listed"), F.lit(0)).alias("n_listed"),
                           *map(_weighted, ("share_listed", "share_control", "effect"))).join(always)
    columns = ["cohort", "n_listed", "n_control", "share_listed", "share_control", "effect"]
    overall = overall.withColumn("cohort", F.lit("all")).withColumn(
        "n_control", F.when(F.col("days") > 0, F.lit(n_others) - F.col("n")).otherwise(0))
    return by_day.withColumn("cohort", F.date_format("first_date", "yyyy-MM-dd")).select(columns).union(overall.select(columns))
