"""Operators on the lines of stored report files: report rows, the cohort of reported pages, listing episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlens.functions.dates import underscore_date
from trafficlens.sources.files import REPORT_FIELDS

COUNTS = ["page_id", "sviews", "sviewsyesterday", "total_views", "watchers", "visitingwatchers"]


def report_rows(lines: DataFrame) -> DataFrame:
    """The rows of stored report files, typed, with ``lang``, ``date`` and ``line_id``; header lines are left out.

    Counts may be written as decimals ('812.0'); an empty field is NULL.
    """
    schema = ", ".join(f"{name} string" for name in REPORT_FIELDS)
    fields = F.from_csv("line", F.lit(schema), {"sep": "\t", "quote": '"', "escape": '"'})
    rows = lines.select("lang", F.col("report_date").alias("date"), "line_id", fields.alias("r")).select(
        "lang", "date", "line_id", "r.*")
    counts = {c: F.col(c).try_cast("decimal(38,6)").cast("bigint") for c in COUNTS}
    return rows.where(~F.col("source").eqNullSafe("source")).withColumns(counts)


def shown_rows(rows: DataFrame) -> DataFrame:
    """Report rows as a page shows them: a blank count is 0, but for the total; a blank title is '--'."""
    blank = {c: F.coalesce(c, F.lit(0)) for c in COUNTS if c not in ("page_id", "total_views")}
    title = F.when(F.col("page_title") != "", F.col("page_title")).otherwise("--")
    return rows.withColumns({**blank, "page_title": title})


def reported_pages(rows: DataFrame) -> DataFrame:
    """Each page's first report day and its counts on that day, in the columns of the listed pages.

    If a day's rows differ, the greatest count holds.
    """
    days = rows.where(F.col("page_id").isNotNull()).groupBy("page_id", "date").agg(
        F.max("watchers").alias("watchers"), F.max("visitingwatchers").alias("visitingwatchers"))
    first = days.groupBy("page_id").agg(F.min(F.struct("date", "watchers", "visitingwatchers")).alias("r"))
    return first.select(F.col("page_id").alias("pageid"), F.date_format("r.date", "yyyy_MM_dd").alias("first_date"),
                        "r.watchers", "r.visitingwatchers")


def compare_cohorts(reported: DataFrame, listed: DataFrame) -> DataFrame:
    """Reported pages beside listed pages: 'only reports', 'only listed', 'same' or 'differs' for each page."""
    r = reported.select(F.col("pageid").alias("page_id"), underscore_date("first_date").alias("first_date"),
                        "watchers", "visitingwatchers")
    listing = F.struct(underscore_date("first_date").alias("first_date"), "watchers", "visitingwatchers")
    known = listed.where(F.col("pageid").isNotNull()).dropDuplicates(["pageid"]).select(
        F.col("pageid").alias("page_id"), listing.alias("listing"))
    same = F.struct("first_date", "watchers", "visitingwatchers").eqNullSafe(F.col("listing"))
    return r.join(known, "page_id", "full").select(
        "page_id", "first_date", "watchers", "visitingwatchers", F.col("listing.first_date").alias("listed_date"),
        F.when(F.col("listing").isNull(), "only reports").when(F.col("first_date").isNull(), "only listed")
        .when(same, "same").otherwise("differs").alias("status"))


def _days_in_episodes(rows: DataFrame) -> DataFrame:
    """Each page's days with a report row: ``sviews``, ``sources``, days without a row before (``gap``) and ``episode``.

    Rows are summed up by page and day first, so a page's window holds one row for each calendar day at most.
    """
    days = rows.where(F.col("page_id").isNotNull()).groupBy("lang", "page_id", "date").agg(
        F.sum("sviews").alias("sviews"), F.collect_set("source").alias("sources"))
    in_order = Window.partitionBy("lang", "page_id").orderBy("date")
    gap = F.date_diff("date", F.lag("date").over(in_order)) - 1
    return days.withColumn("gap", gap).withColumn(
        "episode", F.count_if(F.col("gap").isNull() | (F.col("gap") > 0)).over(in_order))


def listing_episodes(rows: DataFrame) -> DataFrame:
    """Each page's longest runs of consecutive days with a report row, with platforms, views and peak."""
    return _days_in_episodes(rows).groupBy("lang", "page_id", "episode").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.size(F.array_distinct(F.flatten(F.collect_set("sources")))).cast("bigint").alias("n_sources"),
        F.sum("sviews").alias("sviews"),
        F.min(F.struct(-F.coalesce("sviews", F.lit(0)), "date"))["date"].alias("peak_date"),
        F.max(F.when(F.col("gap") > 0, F.col("gap"))).alias("days_away")).drop("episode")


def platform_spread(rows: DataFrame) -> DataFrame:
    """How often, and after how many days, a platform follows another that started an episode of attention.

    ``share`` is of all episodes that ``from_source`` starts, those that never spread included.
    """
    starts = (_days_in_episodes(rows).select("lang", "page_id", "episode", "date", F.explode("sources").alias("source"))
              .groupBy("lang", "page_id", "episode", "source").agg(F.min("date").alias("date")))
    # An episode has as many entries as there are platforms, at most.
    episodes = starts.groupBy("lang", "page_id", "episode").agg(
        F.min("date").alias("start"), F.collect_list(F.struct("source", "date")).alias("starts"))
    led = episodes.select("start", F.filter("starts", lambda s: s["date"] > F.col("start")).alias("followers"),
                          F.explode(F.filter("starts", lambda s: s["date"] == F.col("start"))["source"]).alias("from_source"))
    n_led = led.groupBy("from_source").agg(F.count("*").alias("n_led"))
    pairs = led.select("from_source", "start", F.explode("followers").alias("to")).groupBy(
        "from_source", F.col("to.source").alias("to_source")).agg(
        F.count("*").alias("n_episodes"), F.avg(F.date_diff("to.date", "start")).alias("mean_days"))
    return pairs.join(n_led, "from_source").select(
        "from_source", "to_source", "n_episodes", (F.col("n_episodes") / F.col("n_led")).alias("share"), "mean_days")


def platform_debuts(rows: DataFrame) -> DataFrame:
    """For each page and each platform that it is reported from on its first day: ``sviews`` from there on that day."""
    days = rows.where(F.col("page_id").isNotNull()).groupBy("page_id", "date", "source").agg(F.sum("sviews").alias("sviews"))
    first = days.groupBy("page_id").agg(F.min("date").alias("date"))
    return days.join(first, ["page_id", "date"]).select(
        F.col("page_id").alias("pageid"), F.col("date").alias("first_date"), "source", "sviews")
