import datetime as dt

from trafficlens.plans.daily_referrals import daily_referrals
from tests import helpers as H

D = dt.date(2026, 3, 10)
FB = "https://m.facebook.com/"
RD = "https://www.reddit.com/r/x"


def test_threshold_is_strict_and_counts_all_methods(spark):
    req = H.requests(spark, [
        (D, FB, "en", 1, "desktop", 100),          # exactly the threshold: dropped
        (D, FB, "en", 2, "desktop", 101),          # one more: kept
        (D, FB, "en", 3, "desktop", 60),           # 60 + 30 + 11 app = 101 requests: kept as (60, 30)
        (D, FB, "en", 3, "mobile web", 30),
        (D, FB, "en", 3, "mobile app", 11),
    ])
    hr = H.hourly(spark, [(D, "en.wikipedia", 2, 5, 0, "user")])
    out = {r.page_id: r for r in daily_referrals(req, hr, [D], ["en"], 100).collect()}
    assert set(out) == {2, 3}
    assert (out[3].sviews_desktop, out[3].sviews_mobile) == (60, 30)
    assert out[2].total_views == 5
    assert out[3].total_views is None


def test_total_repeats_per_platform_and_filters_hourly(spark):
    req = H.requests(spark, [(D, FB, "en", 7, "desktop", 3), (D, RD, "en", 7, "mobile web", 3),
                             (D, FB, "de", 7, "desktop", 3)])
    hr = H.hourly(spark, [
        (D, "en.wikipedia", 7, 400, 0, "user"),
        (D, "en.wikipedia", 7, 400, 0, "user"),      # a repeated row counts again
        (D, "en.wikipedia", 7, 100, 0, "user"),
        (D, "en.wikipedia", 7, 50, 1, "user"),       # other namespace
        (D, "en.wikipedia", 7, 50, 0, "spider"),     # not a user
        (D, "en.wiktionary", 7, 50, 0, "user"),      # other family
        (D, "de.wikipedia", 7, 9, 0, "user"),        # same id, other language
        (D + dt.timedelta(days=1), "en.wikipedia", 7, 50, 0, "user"),
    ])
    rows = daily_referrals(req, hr, [D], ["en", "de"], 2).collect()
    totals = {(r.source, r.lang): r.total_views for r in rows}
    assert totals == {("Facebook", "en"): 900, ("Reddit", "en"): 900, ("Facebook", "de"): 9}
    assert all((r.year, r.month, r.day) == (2026, 3, 10) for r in rows)


def test_rows_are_chosen_by_partition_and_filters(spark):
    late = dt.datetime(2026, 3, 9, 23, 59)
    base = ("https://t.co/a", "en", "wikipedia", 5, "desktop", True, 0, "user", "external", 2026, 3, 10)
    rows = [(late,) + base] * 3 + [
        (late, "https://t.co/a", "en", "wikipedia", 5, "desktop", True, 0, "user", "external", 2026, 3, 11),
        (late, "https://t.co/a", "en", "wikipedia", 5, "desktop", False, 0, "user", "external", 2026, 3, 10),
        (late, "https://t.co/a", "en", "wikipedia", 5, "desktop", True, 1, "user", "external", 2026, 3, 10),
        (late, "https://t.co/a", "en", "wikipedia", 5, "desktop", True, 0, "spider", "external", 2026, 3, 10),
        (late, "https://t.co/a", "en", "wikipedia", 5, "desktop", True, 0, "user", "internal", 2026, 3, 10),
        (late, "https://t.co/a", "en", "wiktionary", 5, "desktop", True, 0, "user", "external", 2026, 3, 10),
        (late, "https://t.co/a", "en", "wikipedia", None, "desktop", True, 0, "user", "external", 2026, 3, 10),
        (late, "https://t.co/a", "en", "wikipedia", None, "desktop", True, 0, "user", "external", 2026, 3, 10),
        (late, "https://t.co/a", "en", "wikipedia", None, "mobile web", True, 0, "user", "external", 2026, 3, 10),
    ]
    req = H.request_rows(spark, rows)
    hr = H.hourly(spark, [])
    out = {r.page_id: (r.sviews_desktop, r.sviews_mobile, r.total_views)
           for r in daily_referrals(req, hr, [D], ["en"], 2).collect()}
    # Page 5 has exactly three eligible rows in the day-10 partition; the NULL page is one group.
    assert out == {5: (3, 0, None), None: (2, 1, None)}
