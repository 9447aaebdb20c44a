"""Revision-history operators: as-of lookups, study windows, histories, edit and revert counts.

All per-page work is keyed by page id. The cohort of listed pages is small next
to the revision table, so Spark's adaptive planner broadcasts it when its
runtime size allows and the large revision side is only filtered and partially
aggregated before any shuffle. The ordered per-page steps (revert detection)
run on the study-window rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.dates import midnight, underscore_date
from trafficlens.operators.indexing import with_row_index

HISTORY_TYPE = "array<struct<revid:bigint,ts:timestamp_ntz,sha1:string>>"


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions with repeated rows removed (rows equal in page and revid are copies)."""
    return revisions.dropDuplicates(["page_id", "revid"])


def cohort(listed: DataFrame) -> DataFrame:
    """Distinct listed pages with the first listing day parsed from 'yyyy_MM_dd'."""
    return (listed.select("pageid", "first_date").dropDuplicates(["pageid"])
            .select("pageid", underscore_date("first_date").alias("first_date")))


def first_revision(revisions: DataFrame) -> DataFrame:
    """Each page's oldest revision (smallest ts, then revid) and its number of revisions."""
    return revisions.groupBy("page_id").agg(
        F.min(F.struct("ts", "revid", "sha1")).alias("r"),
        F.count(F.lit(1)).alias("n_revisions"),
    ).select("page_id", "r.revid", "r.ts", "r.sha1", "n_revisions")


def check_revision_order(revisions: DataFrame) -> DataFrame:
    """Revisions whose ts is earlier than that of the page's previous revid ('order'), or lack a sha1 ('no_sha1').

    The previous revision is found without a per-page window: rows are numbered
    over the whole table by (page, revid) with range partitioning, and each row
    is joined to the row numbered one less on the same page (an equi-join that
    spreads even a very large page over many tasks).
    """
    numbered = with_row_index(revisions, [F.col("page_id"), F.col("revid")], "_g", start=0)
    prev = numbered.select("page_id", (F.col("_g") + 1).alias("_g"),
                           F.col("revid").alias("prev_revid"), F.col("ts").alias("prev_ts"))
    order = numbered.join(prev, ["page_id", "_g"]).where(F.col("ts") < F.col("prev_ts")).select(
        "page_id", "revid", F.lit("order").alias("problem"), "ts", "prev_revid", "prev_ts")
    no_sha1 = revisions.where(F.col("sha1").isNull()).select(
        "page_id", "revid", F.lit("no_sha1").alias("problem"), "ts",
        F.lit(None).cast("bigint").alias("prev_revid"), F.lit(None).cast("timestamp_ntz").alias("prev_ts"))
    return order.unionByName(no_sha1)


def revision_as_of(probes: DataFrame, revisions: DataFrame) -> DataFrame:
    """For each (pageid, probe_time), the page's latest revision with ts at or before probe_time.

    Among equal timestamps the greatest revid wins; revid and ts are NULL when
    the page has no revision by then. The revisions are joined to the probes
    with an inner join (the probes can be the broadcast side) and reduced per
    probe with a partial aggregate; probes without a match are added back by a
    join of the small per-probe result.
    """
    revs = revisions.select(F.col("page_id").alias("pageid"), "revid", "ts")
    found = revs.join(probes, (probes.pageid == revs.pageid) & (revs.ts <= probes.probe_time)).groupBy(
        probes.pageid, "probe_time").agg(F.max(F.struct("ts", "revid")).alias("r"))
    return probes.select("pageid", "probe_time").join(found, ["pageid", "probe_time"], "left").select(
        "pageid", "probe_time", "r.revid", "r.ts")


def study_window_bounds(pages: DataFrame, revisions: DataFrame, days: int = settings.STUDY_DAYS) -> DataFrame:
    """Revision current at 00:00 of first_date - days and of first_date + days, per listed page.

    One inner join of the revisions with the cohort (the broadcast side when
    small) up to the later bound, two conditional maxima in a single partially
    aggregated pass, then a join of that per-page result back to the cohort.
    """
    p = pages.select(
        "pageid", "first_date",
        midnight(F.date_sub("first_date", days)).alias("t_lo"),
        midnight(F.date_add("first_date", days)).alias("t_hi"),
    )
    revs = revisions.select(F.col("page_id").alias("rpage"), "revid", "ts")
    joined = revs.join(p, (p.pageid == revs.rpage) & (revs.ts <= p.t_hi))
    agg = joined.groupBy("pageid").agg(
        F.max(F.when(F.col("ts") <= F.col("t_lo"), F.struct("ts", "revid"))).alias("lo"),
        F.max(F.struct("ts", "revid")).alias("hi"),
    )
    return pages.select("pageid", "first_date").join(agg, "pageid", "left").select(
        "pageid", "first_date",
        F.col("lo.revid").alias("revid_two_weeks_prior"), F.col("lo.ts").alias("revdate_two_weeks_prior"),
        F.col("hi.revid").alias("revid_two_weeks_later"), F.col("hi.ts").alias("revdate_two_weeks_later"),
    )


def revisions_between(bounds: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each page's revisions with revid between its two bounds, inclusive; no lower bound, no rows.

    An equi-join on page id with a range condition on revid (a range join that
    the page key turns into a hash join).
    """
    b = bounds.where(F.col("revid_two_weeks_prior").isNotNull()).select(
        "pageid", "first_date", "revid_two_weeks_prior", "revid_two_weeks_later")
    revs = revisions.select(F.col("page_id").alias("rpage"), "revid", "ts", "sha1")
    cond = ((b.pageid == revs.rpage)
            & (revs.revid >= b.revid_two_weeks_prior) & (revs.revid <= b.revid_two_weeks_later))
    return b.join(revs, cond, "inner").select("pageid", "first_date", "revid", "ts", "sha1")


def revision_history(pages: DataFrame, between: DataFrame) -> DataFrame:
    """Each listed page with its window revisions as an array ordered by revid; NULL without history."""
    hist = between.groupBy("pageid").agg(
        F.array_sort(F.collect_list(F.struct("revid", "ts", "sha1"))).alias("history"))
    return pages.select("pageid").join(hist, "pageid", "left").select(
        "pageid", F.col("history").cast(HISTORY_TYPE).alias("history"),
        F.when(F.col("history").isNotNull(), F.size("history")).alias("n_revisions"))


def identity_reverts(revisions: DataFrame, radius: int = settings.REVERT_RADIUS,
                     partition_cols=("page_id",), order_col: str = "revid") -> DataFrame:
    """Flag revisions that restore the checksum of a revision 2..radius+1 places back (identity reverts).

    No step groups a whole page in one task, so a page holding a large share of
    all revisions is spread over many tasks:

    * how far apart two revisions of a page (``partition_cols``) are follows from
      their numbers in a range-partitioned numbering of the whole table by (page, revid);
    * the nearest earlier revision with the same checksum is the row numbered
      one less in a second numbering by (page, sha1, revid), found with an
      equi-join on that number (unique per row, so evenly spread).

    Revisions without a checksum never revert.
    """
    parts = list(partition_cols)
    placed = with_row_index(revisions, [F.col(c) for c in parts] + [F.col(order_col)], "_n")
    keyed = with_row_index(
        placed.where(F.col("sha1").isNotNull()),
        [F.col(c) for c in parts] + [F.col("sha1"), F.col(order_col)], "_h", start=0)
    prev = keyed.select(
        *parts, "sha1", (F.col("_h") + 1).alias("_h"),
        F.col("_n").alias("_prev_n"), F.col(order_col).alias("_prev_revid"))
    matched = keyed.join(prev, [*parts, "sha1", "_h"], "left").drop("_h")
    unkeyed = placed.where(F.col("sha1").isNull()).select(
        "*", F.lit(None).cast("bigint").alias("_prev_n"), F.lit(None).cast("bigint").alias("_prev_revid"))
    both = matched.unionByName(unkeyed)
    gap = F.col("_n") - F.col("_prev_n")
    is_revert = F.col("sha1").isNotNull() & F.coalesce((gap >= 2) & (gap <= radius + 1), F.lit(False))
    return both.withColumn("is_revert", is_revert).withColumn(
        "reverted_to", F.when(F.col("is_revert"), F.col("_prev_revid"))).select(
        *revisions.columns, "is_revert", "reverted_to")


def page_edit_metrics(pages: DataFrame, between: DataFrame, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Edits and identity reverts before, and on or after, each listed page's first listing day.

    A page may come with several days, each with its own revisions in ``between``.
    Reverts are detected within each side separately. All four counts are NULL
    when the page has no history or a window revision lacks its checksum.
    """
    sided = between.withColumn("before", F.col("ts") < midnight("first_date"))
    flagged = identity_reverts(sided, radius, partition_cols=("pageid", "first_date", "before"))
    agg = flagged.groupBy("pageid", "first_date").agg(
        F.count_if(F.col("before")).alias("eb"),
        F.count_if(~F.col("before")).alias("ea"),
        F.count_if(F.col("before") & F.col("is_revert")).alias("rb"),
        F.count_if(~F.col("before") & F.col("is_revert")).alias("ra"),
        F.count_if(F.col("sha1").isNull()).alias("nulls"),
    )
    ok = F.col("nulls") == 0
    return pages.select("pageid", "first_date").join(agg, ["pageid", "first_date"], "left").select(
        "pageid", "first_date",
        F.when(ok, F.col("eb")).alias("edits_before"),
        F.when(ok, F.col("ea")).alias("edits_after"),
        F.when(ok, F.col("rb")).alias("reverts_before"),
        F.when(ok, F.col("ra")).alias("reverts_after"),
    )
