"""The jobs on a small made-up log whose groups pass the retention and privacy thresholds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import helpers
from trafficlens.functions.dates import event_instant
from trafficlens.functions.urls import referer_host
from trafficlens.jobs import referrals, reports
from trafficlens.operators.bootstrap import bootstrap_mean_ci, poisson_bootstrap_ci
from trafficlens.operators.restrictions import scan_restriction_dump
from trafficlens.session import run_dir
from trafficlens.sources.logs import on_days
from trafficlens.streaming.referral_counts import ReferralCountStream

REDDIT, YOUTUBE = "https://www.reddit.com/r/x", "https://www.youtube.com/watch"
DAY1, DAY2 = dt.date(2026, 3, 8), dt.date(2026, 3, 9)
TITLE = 'A "quoted"\ntitle'


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("busy"))
    helpers.requests(spark, [
        (DAY1, REDDIT, "en", 1, "desktop", 610), (DAY2, REDDIT, "en", 1, "desktop", 400), (DAY2, REDDIT, "en", 1, "mobile web", 200),
        (DAY2, YOUTUBE, "en", 1, "desktop", 150), (DAY2, REDDIT, "fr", 2, "mobile web", 505), (DAY2, REDDIT, "en", None, "desktop", 501),
        (DAY2, REDDIT, "en", 3, "desktop", 100),
    ]).write.parquet(f"{folder}/pageview_requests.parquet")
    helpers.hourly(spark, [(DAY1, "en.wikipedia", 1, 5000, 0, "user"), (DAY2, "en.wikipedia", 1, 1000, 0, "user"),
                           (DAY2, "en.wikipedia", 1, 500, 0, "user"), (DAY2, "fr.wikipedia", 1, 9, 0, "user")]).write.parquet(
        f"{folder}/pageview_hourly.parquet")
    body = ('{"query": {"pages": [{"pageid": 1, "ns": 0, "title": "A \\"quoted\\"\\ntitle", "watchers": 70, "visitingwatchers": 40}]}}')
    spark.createDataFrame([(1, "en", dt.datetime(2026, 3, 9, 6), body)], "response_id long, lang string, fetched_at timestamp_ntz, body string").write.parquet(
        f"{folder}/page_info_responses.parquet")
    return folder


KEPT = {
    (DAY1, "Reddit", "en", 1): (610, 0, 5000), (DAY2, "Reddit", "en", 1): (400, 200, 1500), (DAY2, "YouTube", "en", 1): (150, 0, 1500),
    (DAY2, "Reddit", "fr", 2): (0, 505, None), (DAY2, "Reddit", "en", None): (501, 0, None),
}


def stored(df):
    return {(dt.date(r.year, r.month, r.day), r.source, r.lang, r.page_id): (r.sviews_desktop, r.sviews_mobile, r.total_views)
            for r in df.collect()}


def same(got):
    return {(d, s.lower(), lang, p): v for (d, s, lang, p), v in got.items()} == {
        (d, s.lower(), lang, p): v for (d, s, lang, p), v in KEPT.items()}


def test_backfill_resumes_and_replaces_days(spark, busy):
    work, table = run_dir(spark, "resumed"), "resumed_daily"
    first = referrals.referral_backfill(spark, busy, table=table, work=work, days_per_batch=1)
    assert same(stored(first))
    # A finished day stays as it is on a rerun, unless it is to be done anew.
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year=2026, month=3, day=8) SELECT 'x', 'en', 9L, 1L, 1L, 1L")
    assert (DAY1, "x", "en", 9) in stored(referrals.referral_backfill(spark, busy, table=table, work=work))
    assert same(stored(referrals.referral_backfill(spark, busy, table=table, work=work, redo=[DAY1])))


def test_pages_on_two_platforms_are_totalled_once(spark, busy):
    pages = {(r.lang, r.page_id, str(r.date)): r.n_sources for r in referrals.distinct_pages(spark, busy, "*").collect()}
    assert pages == {("en", 1, "2026-03-08"): 1, ("en", 1, "2026-03-09"): 2, ("fr", 2, "2026-03-09"): 1, ("en", None, "2026-03-09"): 1}


def test_reports_keep_titles_with_line_breaks(spark, busy):
    rows = {(r.date, r.lang, r.page_id): (r.sviews, r.sviewsyesterday, r.total_views, r.watchers, r.page_title)
            for r in reports.report_backfill(spark, busy).collect()}
    assert rows[DAY1, "en", 1] == (610, 0, 5000, 70, TITLE)
    assert rows[DAY2, "en", 1] == (600, 610, 1500, 70, TITLE)
    assert set(rows) == {(DAY1, "en", 1), (DAY2, "en", 1), (DAY2, "fr", 2), (DAY2, "en", None)}
    assert [r.page_title for r in reports.daily_report(spark, busy).where("page_id = 1").collect()] == [TITLE]


def test_streamed_days_are_written_when_they_close(spark, busy):
    def rows(day):
        return helpers.requests(spark, [(day, REDDIT, "en", 1, "desktop", 150)])

    def views():
        return {r.day: r.sviews_desktop for r in spark.table("closing_daily").collect()}

    job = ReferralCountStream(spark, helpers.hourly(spark, []), "closing_daily", run_dir(spark, "closing"))
    for batch, day in enumerate((1, 5, 9)):
        job.process(rows(dt.date(2026, 3, day)), batch)
    assert views() == {1: 150, 5: 150}
    job.process(rows(dt.date(2026, 3, 1)), 3)
    assert views() == {1: 300, 5: 150}


def test_ten_years_of_days_make_a_flat_filter(spark):
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=k) for k in range(3650)]
    table = spark.createDataFrame([(2016, 1, 1), (2025, 12, 1), (2026, 1, 1)], "year int, month int, day int")
    assert table.where(on_days(days)).count() == 2
    assert table.where(on_days([])).count() == 0


def test_events_are_ordered_by_instant_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        events = spark.createDataFrame([("2026-03-08T03:10:00Z",), ("2026-03-08T02:30:00.250Z",), ("none",)], "t string")
        order = events.orderBy(event_instant("t").asc_nulls_last()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.t for r in order] == ["2026-03-08T02:30:00.250Z", "2026-03-08T03:10:00Z", "none"]


def test_dump_escapes_and_quoted_null(spark):
    line = r"INSERT INTO `page_restrictions` VALUES (1,'a\"b\n(c),\\n\'','NULL',0,NULL,'',7);"
    (row,) = scan_restriction_dump(spark.createDataFrame([(DAY1, 1, line)], "dump_date date, line_id long, line string")).collect()
    assert tuple(row)[3:] == (1, "a\"b\n(c),\\n'", "NULL", 0, None, "", 7)


def test_small_and_empty_samples_have_intervals(spark):
    few = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 9.0)], "k long, v double")
    row = poisson_bootstrap_ci(few, "k", "v").first()
    assert row.n == 3 and 2 <= row.lo <= row.mean <= row.hi <= 9
    assert [tuple(r) for r in bootstrap_mean_ci(few.limit(0), "k", ["v"]).collect()] == [("v", 0, 0, None, None, None)]


def test_hosts_need_a_scheme(spark):
    urls = spark.createDataFrame([("//www.reddit.com/r/x",), ("HTTPS://Old.Reddit.com/x",), ("-",), (None,)], "u string")
    assert [r[0] for r in urls.select(referer_host(F.col("u"))).collect()] == [None, "Old.Reddit.com", None, None]


def test_platform_views_of_two_days(spark, busy):
    found = {(r.date, r.source, r.lang, r.page_id): (r.sviews, r.prev_sviews) for r in reports.platform_views(spark, busy).collect()}
    assert found == {(DAY1, "Reddit", "en", 1): (610, 0), (DAY2, "Reddit", "en", 1): (600, 610), (DAY2, "YouTube", "en", 1): (150, 0),
                     (DAY2, "Reddit", "fr", 2): (505, 0), (DAY2, "Reddit", "en", None): (501, 0)}


def test_referral_share_of_all_views(spark, busy):
    found = {tuple(r)[:4]: r[-1] for r in referrals.referral_share(spark, busy).collect()}
    assert len(found) == 5
    assert sorted(round(v, 4) for v in found.values() if v is not None) == [0.1, 0.122, 0.4]


def test_written_lines_keep_quoted_line_breaks(spark, busy):
    lines = [r.line for r in reports.write_report_tsv(spark, busy, DAY2).collect()]
    assert set(lines) == {'Reddit\t1\t600\t610\t1500\t70\t40\t"A ""quoted""\ntitle"', "Reddit\t\t501\t0\t\t0\t0\t--"}


def test_first_appearance_of_one_language(spark, busy):
    assert [tuple(r) for r in reports.first_appearance(spark, busy, "fr").collect()] == [(2, DAY2, 0, 0)]
