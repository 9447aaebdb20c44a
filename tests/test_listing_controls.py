"""Control groups of the studies and views of reverted edits, on rows made up for the tests."""

import datetime as dt

import pytest

from tests import helpers
from trafficlens.operators import restrictions as RS
from trafficlens.plans.listing_controls import protection_study_control, watcher_study_control
from trafficlens.plans.reverted_views import views_of_reverted_edits
from trafficlens.sources.tables import LISTED_PAGES, PAGEVIEW_HOURLY, RESTRICTION_CHANGES


def T(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_watchers_gained_beside_pages_of_the_same_size(spark):
    listed = spark.createDataFrame([(1, "2026_03_02", 40, None), (2, "2026_03_02", 500, 0)], LISTED_PAGES)
    entries = spark.createDataFrame(
        [(1, "en", T(12), 1, 60, 0, False), (2, "en", T(2, 12), 2, 999, 5, False), (3, "en", T(1), 3, 50, None, False),
         (3, "en", T(11), 4, 60, 35, False), (4, "fr", T(1), 5, 50, 0, False), (5, "en", T(1), 6, None, None, True)],
        "page_id long, lang string, fetched_at timestamp_ntz, response_id long, watchers long, visitingwatchers long, missing boolean")
    found = {(r.measure, r.digits): tuple(r)[2:] for r in watcher_study_control(listed, entries).collect()}
    assert found == {("watchers", 2): (1, 1, 2.0, 1.0, 1.0), ("visitingwatchers", 1): (0, 1, None, 3.5, None),
                     ("watchers", 0): (1, 1, 2.0, 1.0, 1.0), ("visitingwatchers", 0): (0, 0, None, None, None)}


def test_protections_beside_never_listed_pages(spark):
    listed = spark.createDataFrame([(1, "2026_03_10", 0, 0), (2, "2026_03_10", 0, 0), (3, "2026_03_20", 0, 0)], LISTED_PAGES)
    revs = helpers.revisions(spark, [(page, page, T(1), "a") for page in range(1, 9)])
    # Page 2 is protected from the start, page 7 until the 15th.
    line = ("INSERT INTO `page_restrictions` VALUES (2,'edit','sysop',0,NULL,'infinity',1),(7,'edit','sysop',0,NULL,'20260315000000',2);")
    tuples = RS.scan_restriction_dump(spark.createDataFrame([(dt.date(2026, 3, 1), 1, line)], "dump_date date, line_id long, line string"))
    events = [(1, "2026-03-12T00:00:00Z", "a", '{"edit": "sysop"}'), (4, "2026-03-10T23:00:00Z", "b", '{"edit": "sysop"}'),
              (5, "2026-03-24T01:00:00Z", "c", '{"move": "sysop"}'), (6, "2026-03-25T00:00:00Z", "d", '{"edit": ""}')]
    changes = spark.createDataFrame([(*e, "enwiki", 2026, 3) for e in events], RESTRICTION_CHANGES)
    found = {r.cohort: pytest.approx(tuple(r)[1:]) for r in protection_study_control(listed, revs, tuples, changes).collect()}
    # On the 10th, pages 4 and 7 are protected already and 5 follows within two weeks; on the 20th only 4 is.
    assert found == {"2026-03-10": (1, 3, 1.0, 1 / 3, 2 / 3), "2026-03-20": (1, 4, 0.0, 0.25, -0.25),
                     "all": (2, 4, 0.5, (1 / 3 + 0.25) / 2, (2 / 3 - 0.25) / 2)}


def test_views_while_reverted_content_was_shown(spark):
    revs = helpers.revisions(spark, [(1, 1, T(1), "a"), (1, 2, T(2, 22, 30), "b"), (1, 3, T(2, 23), "c"), (1, 4, T(3, 1, 15), "a"),
                                     (2, 5, T(1), "x"), (2, 6, T(5), "y"), (2, 7, T(4), "x")])
    hours = [(T(2, h), 100) for h in (21, 22, 22, 23)] + [(T(3, h), 40) for h in (0, 1, 2)]
    hourly = spark.createDataFrame([("en.wikipedia", 1, "t", "desktop", "user", 0, n, t.year, t.month, t.day, t.hour) for t, n in hours]
                                   + [("en.wikipedia", 1, "t", "desktop", "spider", 0, 9999, 2026, 3, 2, 23)], PAGEVIEW_HOURLY)
    listed = spark.createDataFrame([(1, "2026_03_04", 0, 0)], LISTED_PAGES)
    found = {r.revid: tuple(r)[2:] for r in views_of_reverted_edits(revs, hourly, listed).collect()}
    assert found == {4: (2, T(2, 22, 30), T(3, 1, 15), 100 + 100 + 40 + 10.0, "before"), 7: (1, T(5), T(4), 0.0, None)}
