"""Operators that turn the request log and hourly totals into daily referral counts.

The plan is: filter human article views from external referers, keep requests
whose referer may be social (cheap text test), classify the referring host,
count per (day, platform, language, page) with map-side partial aggregation,
keep busy groups, then total each kept page's eligible hourly views and attach
the totals. All expressions are native Spark expressions, so the whole chain
stays inside whole-stage code generation; a page that draws a large share of the
log is reduced by the partial aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.urls import (
    classify_platform,
    project_key,
    referer_host,
    social_referer_hint,
)
from trafficlens.sources.logs import partition_date

GROUP_KEY = ["date", "source", "lang", "page_id"]
PAGE_KEY = ["date", "lang", "page_id"]


def human_article_views(requests: DataFrame, langs=None) -> DataFrame:
    """Human page views of articles in the chosen languages that came from an external referer.

    ``requests`` has the columns of :func:`trafficlens.sources.logs.scan_requests`.
    """
    lang_ok = F.col("project").isNotNull() if langs == settings.ALL_LANGS else \
        F.col("project").isin(list(settings.as_langs(langs)))
    return requests.where(
        F.col("is_pageview")
        & (F.col("project_class") == settings.WIKI_FAMILY)
        & lang_ok
        & (F.col("namespace_id") == 0)
        & (F.col("agent_type") == "user")
        & (F.col("referer_class") == "external")
    )


def social_prefilter(requests: DataFrame) -> DataFrame:
    """Requests whose referer contains a social-platform marker; NULL referers are dropped."""
    return requests.where(social_referer_hint("referer"))


def uncounted_referers(requests: DataFrame) -> DataFrame:
    """Referring hosts whose requests don't count as referrals, in lower case, with their volume.

    ``near_miss`` names the platform that the host's lower-case form belongs to: such requests were
    missed for their letter case or by the cheap text test.
    """
    host = referer_host("referer")
    counted = F.coalesce(social_referer_hint("referer") & classify_platform(host).isNotNull(), F.lit(False))
    page = F.when(F.col("page_id").isNotNull(), F.struct("project", "page_id"))
    return (
        requests.where(~counted)
        .select(F.lower(host).alias("host"), page.alias("page"), partition_date().alias("date"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("page").alias("n_pages"),
             F.min("date").alias("first_day"), F.max("date").alias("last_day"))
        .withColumn("near_miss", classify_platform("host"))
    )


def project_referrals(requests: DataFrame) -> DataFrame:
    """Classified referrals: partition date, platform, language, page and access method.

    Rows whose referer has no host or an unmatched host are dropped.
    """
    return (
        requests
        .select(
            partition_date().alias("date"),
            classify_platform(referer_host("referer")).alias("source"),
            F.col("project").alias("lang"),
            "page_id",
            "access_method",
        )
        .where(F.col("source").isNotNull())
    )


def platform_view_counts(referrals: DataFrame) -> DataFrame:
    """Desktop, mobile-web and all-method request counts per (date, platform, language, page)."""
    return referrals.groupBy(*GROUP_KEY).agg(
        F.count_if(F.col("access_method") == "desktop").alias("sviews_desktop"),
        F.count_if(F.col("access_method") == "mobile web").alias("sviews_mobile"),
        F.count(F.lit(1)).alias("n_requests"),
    )


def min_count_threshold(counts: DataFrame, data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    """Groups with strictly more requests, over all access methods, than the threshold."""
    return counts.where(F.col("n_requests") > F.lit(data_threshold))


def distinct_pages(groups: DataFrame) -> DataFrame:
    """Distinct (date, language, page) keys of kept groups, with their number of platforms."""
    return groups.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("n_sources"))


def eligible_totals(hourly: DataFrame, langs=None) -> DataFrame:
    """Hourly rows that count toward an article's total: namespace 0, users, the chosen wikis."""
    if langs == settings.ALL_LANGS:
        wiki_ok = F.col("project").endswith("." + settings.WIKI_FAMILY)
    else:
        wiki_ok = F.col("project").isin([f"{lang}.{settings.WIKI_FAMILY}" for lang in settings.as_langs(langs)])
    return hourly.where((F.col("namespace_id") == 0) & (F.col("agent_type") == "user") & wiki_ok)


def hourly_for_pages(hourly: DataFrame, pages: DataFrame) -> DataFrame:
    """Hourly rows of the referred pages, matched on partition day, page and project key.

    ``pages`` holds (date, lang, page_id). The join is an equi-join on a computed
    project key, so a NULL page id never matches and other families never match.
    Spark's adaptive planner broadcasts the page keys when their runtime size is
    under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    keys = pages.select(
        "date", "lang", "page_id", project_key("lang", settings.WIKI_FAMILY).alias("project")
    )
    rows = hourly.select(
        partition_date().alias("date"), "project", "page_id", "hour",
        "access_method", "agent_type", "namespace_id", "view_count",
    )
    return rows.join(keys, ["date", "project", "page_id"], "inner").select(
        "date", "lang", "page_id", "hour", "access_method", "agent_type", "namespace_id", "view_count"
    )


def total_views(rows: DataFrame) -> DataFrame:
    """Sum of view counts per (date, language, page)."""
    return rows.groupBy(*PAGE_KEY).agg(F.sum("view_count").cast("bigint").alias("total_views"))


def attach_totals(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join of per-platform counts to page totals; the total repeats per platform, NULL if none."""
    return groups.join(totals.select(*PAGE_KEY, "total_views"), PAGE_KEY, "left").select(
        *GROUP_KEY, "sviews_desktop", "sviews_mobile", "total_views"
    )


def platform_daily_totals(referrals: DataFrame) -> DataFrame:
    """Per (date, platform, language): classified referral requests, desktop and mobile-web counts, pages.

    Taken before the retention threshold, so it shows each platform's whole
    referral volume; ``n_pages`` counts distinct page ids (NULL excluded).
    """
    return referrals.groupBy("date", "source", "lang").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("access_method") == "desktop").alias("sviews_desktop"),
        F.count_if(F.col("access_method") == "mobile web").alias("sviews_mobile"),
        F.countDistinct("page_id").alias("n_pages"),
    )


def referral_share(daily: DataFrame) -> DataFrame:
    """Share of a page's total views that one platform referred that day (NULL without a positive total)."""
    sviews = F.col("sviews_desktop") + F.col("sviews_mobile")
    return daily.select(
        "date", "source", "lang", "page_id", sviews.alias("sviews"), "total_views",
        F.when(F.col("total_views") > 0, sviews / F.col("total_views")).alias("share"))
