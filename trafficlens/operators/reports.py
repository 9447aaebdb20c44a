"""Operators of the daily report: privacy filter, day-over-day pairing, page info, ranking, rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions import text as TX
from trafficlens.functions.dates import midnight
from trafficlens.operators.indexing import broadcast_if_small, with_row_index

REPORT_KEY = ["date", "lang", "source", "page_id"]
REPORT_COLUMNS = [
    "date", "lang", "source", "page_id", "sviews", "sviewsyesterday", "total_views",
    "watchers", "visitingwatchers", "page_title",
]


def check_privacy_threshold(threshold: int, floor: int = settings.PRIVACY_FLOOR) -> None:
    """Refuse a privacy threshold under the floor."""
    if threshold < floor:
        raise ValueError(f"privacy threshold {threshold} is below the allowed floor {floor}")


def with_sviews(daily: DataFrame) -> DataFrame:
    """Daily rows (with ``date``) plus platform views: desktop + mobile web."""
    return daily.withColumn("sviews", F.col("sviews_desktop") + F.col("sviews_mobile"))


def platform_views(daily: DataFrame) -> DataFrame:
    """Platform views of each daily row and of the same lang/source/page the calendar day before (0 if none)."""
    cur = with_sviews(daily)
    prev = cur.select(
        F.date_add("date", 1).alias("date"), "lang", "source", "page_id", F.col("sviews").alias("prev_sviews"))
    return cur.join(prev, ["date", "lang", "source", "page_id"], "left").select(
        "date", "source", "lang", "page_id", "sviews", F.coalesce("prev_sviews", F.lit(0)).alias("prev_sviews"))


def privacy_filter(daily: DataFrame, threshold: int = settings.PRIVACY_THRESHOLD,
                   floor: int = settings.PRIVACY_FLOOR) -> DataFrame:
    """Daily rows whose platform views are strictly above the threshold."""
    check_privacy_threshold(threshold, floor)
    return with_sviews(daily).where(F.col("sviews") > F.lit(threshold)).select(
        "date", "source", "lang", "page_id", "sviews", "total_views")


def day_over_day(daily: DataFrame, threshold: int = settings.PRIVACY_THRESHOLD,
                 floor: int = settings.PRIVACY_FLOOR) -> DataFrame:
    """Privacy-filtered rows with the previous calendar day's privacy-filtered views (0 when hidden or absent)."""
    today = privacy_filter(daily, threshold, floor)
    yesterday = today.select(
        F.date_add("date", 1).alias("date"), "lang", "source", "page_id",
        F.col("sviews").alias("sviewsyesterday"))
    return today.join(yesterday, REPORT_KEY, "left").select(
        *REPORT_KEY, "sviews", F.coalesce("sviewsyesterday", F.lit(0)).alias("sviewsyesterday"), "total_views")


def latest_page_entries(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """For each (date, lang, page_id) of ``rows``, the newest page entry fetched before the end of the next day.

    An as-of join: equi-join on (lang, page_id), keep entries fetched before
    midnight of date + 2, and take the one with the latest (fetched_at, response_id).
    """
    # Report rows are few (each is above the privacy threshold); broadcast them once counted.
    keys = broadcast_if_small(rows.select("date", "lang", "page_id").distinct())
    e = entries.select(
        "lang", "page_id", "fetched_at", "response_id", "title", "watchers", "visitingwatchers", "missing")
    joined = e.join(keys, ["lang", "page_id"]).where(F.col("fetched_at") < midnight(F.date_add("date", 2)))
    return joined.groupBy("date", "lang", "page_id").agg(
        F.max_by(
            F.struct("title", "watchers", "visitingwatchers", "missing"),
            F.struct("fetched_at", "response_id"),
        ).alias("entry"))


def enrich_page_info(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Add page_title, watchers and visitingwatchers; defaults '--', 0 and 0 for absent values."""
    latest = latest_page_entries(rows, entries)
    present = F.col("entry").isNotNull() & ~F.coalesce(F.col("entry.missing"), F.lit(False))
    return rows.join(latest, ["date", "lang", "page_id"], "left").select(
        *[c for c in rows.columns],
        F.when(present, F.coalesce("entry.watchers", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("watchers"),
        F.when(present, F.coalesce("entry.visitingwatchers", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("visitingwatchers"),
        F.when(present, F.coalesce("entry.title", F.lit("--"))).otherwise(F.lit("--")).alias("page_title"),
    )


def rank_report(report: DataFrame) -> DataFrame:
    """Rank 1..n within each (date, lang) by platform views, then source, page id and, if there is one, line id."""
    ties = [c for c in ("source", "page_id", "line_id") if c in report.columns]
    w = Window.partitionBy("date", "lang").orderBy(F.desc("sviews"), *ties)
    return report.withColumn("rank", F.row_number().over(w))


def sort_report(report: DataFrame) -> DataFrame:
    """All report rows numbered 1..N by (date, lang, views desc, source, page_id), without a single-task sort."""
    order = [F.col("date"), F.col("lang"), F.desc("sviews"), F.col("source"), F.col("page_id")]
    return with_row_index(report, order, "pos")


def mask_small_counts(report: DataFrame, privacy_threshold: int = settings.PRIVACY_THRESHOLD) -> DataFrame:
    """Report rows with display texts for yesterday's views, total and watcher counts."""
    return report.select("*", *[c.alias(n) for n, c in TX.mask_columns(privacy_threshold).items()])


def report_rows(report: DataFrame, privacy_threshold: int = settings.PRIVACY_THRESHOLD) -> DataFrame:
    """Ranked, masked rows with their rendered wikitext."""
    masked = mask_small_counts(rank_report(report), privacy_threshold)
    return masked.withColumn("row_text", TX.report_row_text(
        "rank", "source", "page_title", "sviews", "yesterday_text", "total_text", "watchers_text", "visiting_text"))


def assemble_report(days: DataFrame, report: DataFrame,
                    privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                    title_phrase: str = TX.TITLE_PHRASE) -> DataFrame:
    """One wikitext document per (date, lang) of ``days``, rows in rank order; empty reports keep their header.

    A report holds only rows above the privacy threshold, so each (date, lang)
    group is small; its rows are gathered and ordered inside one aggregate.
    """
    rows = report_rows(report, privacy_threshold)
    bodies = rows.groupBy("date", "lang").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "row_text"))), lambda r: r["row_text"]),
            "").alias("body"))
    return days.select("date", "lang").distinct().join(bodies, ["date", "lang"], "left").select(
        "date", "lang",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.concat(TX.report_header_text("date", title_phrase), F.coalesce("body", F.lit("")),
                 F.lit(TX.TABLE_CLOSE)).alias("doc"))


def render_report(report: DataFrame, day, lang: str,
                  privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                  title_phrase: str = TX.TITLE_PHRASE) -> DataFrame:
    """The document of one language-day report as one row (a global aggregate, so an empty report still gives one)."""
    rows = report_rows(report, privacy_threshold)
    body = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "row_text"))), lambda r: r["row_text"]),
            "").alias("body"))
    d = F.lit(day).cast("date")
    return body.select(
        d.alias("date"), F.lit(lang).alias("lang"), F.col("n_rows").cast("bigint").alias("n_rows"),
        F.concat(TX.report_header_text(d, title_phrase), F.coalesce("body", F.lit("")),
                 F.lit(TX.TABLE_CLOSE)).alias("doc"))


def first_appearance(report: DataFrame) -> DataFrame:
    """Cohort of reported pages: first report date and the watcher counts on that day."""
    return report.groupBy("page_id").agg(
        F.min("date").alias("first_date"),
        F.min_by(F.struct("watchers", "visitingwatchers"), "date").alias("w"),
    ).select("page_id", "first_date", "w.watchers", "w.visitingwatchers")
