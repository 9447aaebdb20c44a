"""Request log to daily referral table: counts per day, platform, language and article."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.operators import referrals as R
from trafficlens.operators.indexing import broadcast_if_small
from trafficlens.session import ensure_checkpoint_dir
from trafficlens.sources.logs import on_days, scan_requests

DAILY_COLUMNS = [
    "source", "lang", "page_id", "sviews_desktop", "sviews_mobile", "total_views",
    "year", "month", "day",
]


def kept_groups(requests: DataFrame, days: Iterable | None = None, langs=None,
                data_threshold: int = settings.DATA_THRESHOLD) -> DataFrame:
    """Referral groups of the given partition days (all when None) above the retention threshold."""
    log = requests if days is None else requests.where(on_days(days))
    refs = R.project_referrals(R.social_prefilter(R.human_article_views(scan_requests(log), langs)))
    return R.min_count_threshold(R.platform_view_counts(refs), data_threshold)


def page_totals(hourly: DataFrame, groups: DataFrame, days: Iterable | None = None, langs=None) -> DataFrame:
    """Total eligible hourly views of the pages in ``groups``, per day."""
    rows = hourly if days is None else hourly.where(on_days(days))
    eligible = R.eligible_totals(rows, langs)
    # Each kept group has more requests than the retention threshold, so the kept
    # pages are few next to the hourly table; they are broadcast once counted.
    pages = broadcast_if_small(R.distinct_pages(groups))
    return R.total_views(R.hourly_for_pages(eligible, pages))


def daily_referrals(requests: DataFrame, hourly: DataFrame, days: Iterable | None = None, langs=None,
                    data_threshold: int = settings.DATA_THRESHOLD, materialize: bool = True) -> DataFrame:
    """Rows of the daily referral table for the given partition days (all days when None).

    One row per kept (day, platform, language, page) group with desktop and
    mobile-web counts and the page's total views that day (NULL without hourly rows).
    With ``materialize`` the kept groups are checkpointed before the totals are
    attached, so the request log is read once.
    """
    days = None if days is None else list(days)
    groups = kept_groups(requests, days, langs, data_threshold)
    if materialize:
        # The kept groups feed both the page totals and the final join. Writing
        # them once to the shared checkpoint folder means the request log is
        # scanned once, and a lost executor never re-reads the log.
        ensure_checkpoint_dir(groups.sparkSession)
        groups = groups.checkpoint(eager=True)
    totals = page_totals(hourly, groups, days, langs)
    return with_partition_columns(R.attach_totals(groups, totals))


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Replace the ``date`` column by the table's integer year, month and day."""
    return df.select(
        "source", "lang", "page_id", "sviews_desktop", "sviews_mobile", "total_views",
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
    )
