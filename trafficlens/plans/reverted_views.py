"""How many readers saw content that editors later reverted, estimated from the hourly view totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.dates import midnight, underscore_date
from trafficlens.operators import revisions as RV
from trafficlens.operators.indexing import with_row_index
from trafficlens.session import ensure_checkpoint_dir


def reverted_spans(revisions: DataFrame, radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Each identity revert with the time during which what it undid was shown.

    ``shown_from`` is when the first undone revision came, ``shown_to`` when it was reverted; ``n_undone`` revisions lie
    between the restored one and the revert.
    """
    ensure_checkpoint_dir(revisions.sparkSession)
    flagged = RV.identity_reverts(RV.distinct_revisions(revisions), radius)
    numbered = with_row_index(flagged, [F.col("page_id"), F.col("revid")], "n")
    reverts = numbered.where("is_revert")
    # The first undone revision follows the restored one in the numbering.
    restored = reverts.select("page_id", F.col("reverted_to").alias("revid")).distinct()
    after = numbered.join(restored, ["page_id", "revid"]).select("page_id", F.col("revid").alias("reverted_to"), (F.col("n") + 1).alias("first"))
    first = numbered.select(F.col("n").alias("first"), F.col("ts").alias("shown_from")).join(after, "first")
    return reverts.join(first, ["page_id", "reverted_to"]).select(
        "page_id", "revid", (F.col("n") - F.col("first")).alias("n_undone"), "shown_from", F.col("ts").alias("shown_to"))


def views_of_reverted_edits(revisions: DataFrame, hourly: DataFrame, listed: DataFrame, lang: str = "en",
                            radius: int = settings.REVERT_RADIUS) -> DataFrame:
    """Readers' views of a page while reverted content was shown, with ``phase`` as seen from the page's listing.

    An hour that lies partly in that time counts for its part. A time is cut into days, so that it meets only its own
    days' views, and a page's views of an hour are summed up first.
    """
    spans = reverted_spans(revisions, radius).checkpoint()
    of_readers = (F.col("project") == f"{lang}.{settings.WIKI_FAMILY}") & (F.col("namespace_id") == 0) & (F.col("agent_type") == "user")
    pages = spans.select("page_id").distinct()
    views = (hourly.where(of_readers).groupBy("page_id", F.make_date("year", "month", "day").alias("day"), "hour")
             .agg(F.sum("view_count").alias("views")).join(pages, "page_id", "left_semi"))
    days = spans.where("shown_to > shown_from").select("page_id", "revid", "shown_from", "shown_to", F.explode(
        F.sequence(F.to_date("shown_from"), F.to_date("shown_to"))).alias("day"))
    start = F.timestamp_diff("MICROSECOND", midnight("day"), F.greatest("shown_from", midnight("day"))) / 3_600_000_000
    end = F.timestamp_diff("MICROSECOND", midnight("day"), F.least("shown_to", midnight(F.date_add("day", 1)))) / 3_600_000_000
    part = F.least(F.col("end"), F.col("hour") + 1) - F.greatest(F.col("start"), F.col("hour"))
    seen = (days.select("page_id", "revid", "day", start.alias("start"), end.alias("end")).join(views, ["page_id", "day"])
            .where(part > 0).groupBy("page_id", "revid").agg(F.sum(part * F.col("views")).alias("views")))
    first = listed.dropDuplicates(["pageid"]).select(F.col("pageid").alias("page_id"), midnight(underscore_date("first_date")).alias("listed_at"))
    phase = F.when(F.col("shown_to") < F.col("listed_at"), "before").when(F.col("listed_at").isNotNull(), "after")
    return (spans.join(seen, ["page_id", "revid"], "left").join(first, "page_id", "left")
            .select("page_id", "revid", "n_undone", "shown_from", "shown_to", F.coalesce("views", F.lit(0.0)).alias("views"), phase.alias("phase")))
