"""Day-partitioned scans of the request log and the hourly view totals.

Days are selected by the arrival partition (year, month, day), never by the
event time: a late request whose ``dt`` falls on the previous day counts in the
partition where it sits. Literal predicates on the partition columns let Spark
prune partitions (or row groups) before reading any data.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(day) -> _dt.date:
    """Accept a date, a datetime or 'YYYY-MM-DD' text; refuse anything else."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    if isinstance(day, str):
        try:
            return _dt.date.fromisoformat(day)
        except ValueError as exc:
            raise ValueError(f"invalid date {day!r}; expected YYYY-MM-DD") from exc
    raise ValueError(f"invalid date {day!r}")


def on_days(days: Iterable) -> Column:
    """Predicate selecting the given partition days, as literals on year, month and day."""
    months: dict[tuple[int, int], set[int]] = {}
    for d in map(as_date, days):
        months.setdefault((d.year, d.month), set()).add(d.day)
    terms = [(F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(*sorted(of_month))
             for (year, month), of_month in sorted(months.items())]
    # Joined pairwise, so the expression stays flat however many months there are.
    while len(terms) > 1:
        terms = [reduce(Column.__or__, terms[i:i + 2]) for i in range(0, len(terms), 2)]
    return terms[0] if terms else F.lit(False)


def partition_date() -> Column:
    """The calendar date of a row's (year, month, day) partition."""
    return F.make_date("year", "month", "day")


def scan_requests(requests: DataFrame, day=None) -> DataFrame:
    """Rows of the request log, optionally of one partition day, with short host-field names."""
    df = requests if day is None else requests.where(on_days([day]))
    return df.select(
        "dt", "referer",
        F.col("normalized_host_project").alias("project"),
        F.col("normalized_host_project_class").alias("project_class"),
        "page_id", "access_method", "is_pageview", "namespace_id", "agent_type",
        "referer_class", "year", "month", "day",
    )


def scan_hourly(hourly: DataFrame, day=None) -> DataFrame:
    """Rows of the hourly totals, optionally of one partition day (all 24 hours)."""
    return hourly if day is None else hourly.where(on_days([day]))


_PARTITION_PATH = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/")


def days_from_paths(df: DataFrame) -> list[_dt.date] | None:
    """Partition days named by the table's file paths (year=/month=/day= folders), or None if not laid out so.

    This answers from the file listing alone, without reading any data.
    """
    days = set()
    for path in df.inputFiles():
        m = _PARTITION_PATH.search(path)
        if m is None:
            return None
        days.add(_dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))))
    return sorted(days)


def partition_days(df: DataFrame) -> list[_dt.date]:
    """Sorted partition days present in a day-partitioned table.

    From the folder names when the table is stored partitioned; otherwise from
    a distinct over the three partition columns (only those columns are read).
    """
    listed = days_from_paths(df)
    if listed is not None:
        return listed
    rows = df.select("year", "month", "day").distinct().collect()
    return sorted(_dt.date(r.year, r.month, r.day) for r in rows)


def latest_day(df: DataFrame) -> _dt.date:
    """The most recent partition day: the default report day, like 'yesterday' in a daily run."""
    listed = days_from_paths(df)
    if listed:
        return listed[-1]
    r = df.select(F.max(partition_date()).alias("d")).first()
    if r is None or r.d is None:
        raise ValueError("the table has no partitions")
    return r.d
