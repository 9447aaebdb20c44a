"""Builders of small synthetic input tables for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trafficlens.sources.tables import PAGEVIEW_HOURLY, PAGEVIEW_REQUESTS, REVISIONS


def requests(spark, groups):
    """A request log from (day, referer, lang, page_id, access_method, n) groups of identical rows."""
    rows = []
    for day, referer, lang, page, method, n in groups:
        for _ in range(n):
            rows.append((dt.datetime(day.year, day.month, day.day, 12, 0), referer, lang, "wikipedia", page,
                         method, True, 0, "user", "external", day.year, day.month, day.day))
    return spark.createDataFrame(rows, PAGEVIEW_REQUESTS)


def request_rows(spark, rows):
    """A request log from full rows (dt, referer, project, class, page, method, pageview, ns, agent, class, y, m, d)."""
    return spark.createDataFrame(rows, PAGEVIEW_REQUESTS)


def hourly(spark, rows):
    """Hourly totals from (day, project, page_id, view_count, namespace_id, agent_type) rows."""
    out = [(project, page, "t", "desktop", agent, ns, views, d.year, d.month, d.day, 0)
           for d, project, page, views, ns, agent in rows]
    return spark.createDataFrame(out, PAGEVIEW_HOURLY)


def revisions(spark, rows):
    """Revisions from (page_id, revid, ts, sha1) rows."""
    return spark.createDataFrame(rows, REVISIONS)


def sorted_rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def col_values(df, col):
    return [r[0] for r in df.select(F.col(col)).collect()]
