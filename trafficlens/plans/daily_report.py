"""Daily table to report: privacy-filtered day-over-day views with page title and watchers,
and the ranked, masked wikitext document built from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.operators import reports as RP
from trafficlens.plans import daily_referrals as P1
from trafficlens.sources.logs import as_date


def with_date(daily: DataFrame) -> DataFrame:
    """Daily table rows with their partition date as ``date``."""
    if "date" in daily.columns:
        return daily
    return daily.withColumn("date", F.make_date("year", "month", "day"))


def reports(daily: DataFrame, entries: DataFrame, privacy_threshold: int = settings.PRIVACY_THRESHOLD,
            floor: int = settings.PRIVACY_FLOOR) -> DataFrame:
    """Report rows for every (date, lang) of the daily rows, each paired with its previous day."""
    RP.check_privacy_threshold(privacy_threshold, floor)
    dod = RP.day_over_day(with_date(daily), privacy_threshold, floor)
    return RP.enrich_page_info(dod, entries).select(*RP.REPORT_COLUMNS)


def daily_report(requests: DataFrame, hourly: DataFrame, entries: DataFrame, day, lang: str,
                 data_threshold: int = settings.DATA_THRESHOLD,
                 privacy_threshold: int = settings.PRIVACY_THRESHOLD,
                 floor: int = settings.PRIVACY_FLOOR) -> DataFrame:
    """Report rows of one language and day, computed from the request log for that day and the day before."""
    RP.check_privacy_threshold(privacy_threshold, floor)
    d = as_date(day)
    daily = P1.daily_referrals(requests, hourly, [d - _dt.timedelta(days=1), d], [lang], data_threshold)
    rows = reports(daily, entries.where(F.col("lang") == lang), privacy_threshold, floor)
    return rows.where(F.col("date") == F.lit(d))
