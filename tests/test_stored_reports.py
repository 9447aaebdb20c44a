"""Cohorts and episodes from stored report lines, uncounted referers, and state that outlives a run; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tests import helpers
from trafficlens.jobs import protection, reports, studies
from trafficlens.operators import referrals as R
from trafficlens.operators import stored_reports as SR
from trafficlens.plans.edit_control import edit_study_control
from trafficlens.plans.editor_response import editor_response
from trafficlens.session import run_dir
from trafficlens.sources.files import REPORT_HEADER_LINE
from trafficlens.sources.logs import scan_requests
from trafficlens.sources.tables import LISTED_PAGES, PAGE_INFO_RESPONSES, REPORT_LINES, RESTRICTION_CHANGES, RESTRICTION_DUMP_LINES


def D(day, month=3):
    return dt.date(2026, month, day)


def T(day, hour=0, month=3):
    return dt.datetime(2026, month, day, hour)


LINES = [
    (D(31), "en", REPORT_HEADER_LINE),
    (D(31), "en", 'Reddit\t7\t600\t0\t900.0\t\t40.0\t"A ""quoted"" title"'),
    (D(1, 4), "en", "Reddit\t7\t700\t600\t900\t31\t0\tA"),
    (D(1, 4), "en", "YouTube\t7\t501\t0\t900\t33\t0\tA"),
    (D(4, 4), "en", "YouTube\t7\t1201\t0\t900\t33\t0\tA"),
    (D(1, 4), "fr", "TikTok\t7\t502\t0\t\t\t\t"),
    (D(2, 4), "en", "TikTok\t8\t502\t0\t\t0\t\t"),
]


def _rows(spark):
    lines = [(n, lang, day, line) for n, (day, lang, line) in enumerate(LINES)]
    return SR.report_rows(spark.createDataFrame(lines, REPORT_LINES))


def test_cohort_of_reported_pages(spark):
    rows = _rows(spark)
    assert rows.where("date = '2026-03-31'").select("total_views", "watchers", "visitingwatchers", "page_title").collect() == [
        (900, None, 40, 'A "quoted" title')]
    reported = SR.reported_pages(rows.where("lang = 'en'"))
    assert sorted(map(tuple, reported.collect())) == [(7, "2026_03_31", None, 40), (8, "2026_04_02", 0, None)]
    listed = spark.createDataFrame([(7, "2026_03_31", None, 40)] * 2 + [(8, "2026_04_03", 0, None), (9, "2026_04_03", 1, 2)], LISTED_PAGES)
    assert {r.page_id: r.status for r in SR.compare_cohorts(reported, listed).collect()} == {7: "same", 8: "differs", 9: "only listed"}
    assert {r.status for r in SR.compare_cohorts(reported, listed.limit(0)).collect()} == {"only reports"}


def test_episodes_run_across_months(spark):
    found = SR.listing_episodes(_rows(spark)).where("page_id = 7").orderBy("lang", "start_date").collect()
    assert list(map(tuple, found)) == [
        ("en", 7, D(31), D(1, 4), 2, 2, 1801, D(1, 4), None), ("en", 7, D(4, 4), D(4, 4), 1, 1, 1201, D(4, 4), 2),
        ("fr", 7, D(1, 4), D(1, 4), 1, 1, 502, D(1, 4), None)]


def test_uncounted_referers_show_near_misses(spark):
    log = helpers.requests(spark, [
        (D(8), "https://M.Facebook.com/", "en", 1, "desktop", 2), (D(9), "https://m.facebook.com/x", "fr", 1, "desktop", 1),
        (D(9), "https://M.FACEBOOK.com/", "fr", 1, "desktop", 1), (D(9), "https://t.co", "en", None, "desktop", 1),
        (D(9), "https://x-posts.example/", "en", 4, "desktop", 1), (D(9), "-", "en", 4, "desktop", 1), (D(9), None, "en", 4, "desktop", 1)])
    found = R.uncounted_referers(R.human_article_views(scan_requests(log), "*")).orderBy("host").collect()
    assert list(map(tuple, found)) == [("m.facebook.com", 3, 2, D(8), D(9), "Facebook"), ("t.co", 1, 0, D(9), D(9), "Twitter"),
                                       ("x-posts.example", 1, 1, D(9), D(9), None)]


def test_editor_response_counts_hours_from_midnight(spark):
    listed = spark.createDataFrame([(1, "2026_03_10", 0, 0), (2, "2026_03_10", 0, 0)], LISTED_PAGES)
    revs = helpers.revisions(spark, [(1, 1, T(1), "a"), (1, 2, T(9), "b"), (1, 3, T(10), "c"), (1, 4, T(11, 6), "a"), (2, 5, T(9), "x")])
    changes = spark.createDataFrame(
        [(1, "2026-03-10T23:00:00Z", "e1", '{"edit": "sysop"}'), (1, "2026-03-11T00:00:00Z", "e2", '{"edit": ""}'),
         (1, "2026-03-12T00:30:00.000Z", "e3", '{"edit": "", "move": "sysop"}')],
        "page_id long, log_timestamp string, event_id string, page_restrictions string")
    found = {r.pageid: tuple(r)[2:] for r in editor_response(listed, revs, changes).collect()}
    assert found == {1: (0.0, 30.0, 48.5), 2: (None, None, None)}


def test_control_pages_are_taken_as_if_listed(spark):
    listed = spark.createDataFrame([(1, "2026_03_20", 0, 0), (2, "2026_03_25", 0, 0)], LISTED_PAGES)
    revs = helpers.revisions(spark, [
        (1, 1, T(1), "a"), (1, 2, T(21), "b"), (1, 3, T(22), "c"), (1, 4, T(23), "a2"),   # 1 before, 3 after
        (3, 5, T(6), "d"), (3, 6, T(19), "e"), (3, 7, T(21), "f"),                        # current at midnight; 2 before, 1 after
        (4, 8, T(18), "g")])                                                              # too young for either day
    found = {(r.cohort, r.metric): tuple(r)[2:] for r in edit_study_control(listed, revs).collect()}
    assert found["2026-03-20", "edits"] == (1, 1, 2.0, -1.0, 3.0)
    assert found["2026-03-25", "edits"] == (0, 1, None, -3.0, None)
    assert found["all", "edits"] == (1, 1, 2.0, -1.0, 3.0)
    assert found["all", "reverts"] == (1, 1, 0.0, 0.0, 0.0) and len(found) == 6


def _responses(spark, response_id, day, watchers):
    body = f'{{"query": {{"pages": [{{"pageid": 7, "ns": 0, "title": "t", "watchers": {watchers}}}]}}}}'
    return spark.createDataFrame([(response_id, "en", T(day), body)], PAGE_INFO_RESPONSES)


def test_page_info_continues_from_a_stored_dimension(spark):
    base = run_dir(spark, "page_info_runs")
    for name, day in (("new", 9), ("old", 5)):
        _responses(spark, day, day, 30 + day).write.parquet(f"{base}/{name}/page_info_responses.parquet")
    _responses(spark, 1, 1, 1).limit(0).write.parquet(f"{base}/none/page_info_responses.parquet")
    reports.page_info_upsert(spark, f"{base}/new", work=f"{base}/1")
    later = reports.page_info_upsert(spark, f"{base}/old", dimension=f"{base}/1/current", work=f"{base}/2")
    assert [r.watchers for r in later.collect()] == [39]
    assert reports.page_info_upsert(spark, f"{base}/none", dimension=f"{base}/2/current").count() == 1
    assert reports.page_info_upsert(spark, f"{base}/none").count() == 0


def test_restriction_state_continues_from_an_earlier_run(spark):
    base = run_dir(spark, "restriction_runs")
    dump = [(1, D(1), "INSERT INTO `page_restrictions` VALUES (1,'edit','sysop',0,NULL,'infinity',1);")]
    for name, event in (("a", (1, "2026-03-09T00:00:00Z", "e2", '{"edit": "autoconfirmed"}', "enwiki", 2026, 3)),
                        ("b", (1, "2026-03-05T00:00:00Z", "e1", '{"edit": "", "move": "sysop"}', "enwiki", 2026, 3))):
        spark.createDataFrame(dump, RESTRICTION_DUMP_LINES).write.parquet(f"{base}/{name}/restriction_dump_lines.parquet")
        spark.createDataFrame([event, (5, event[1], f"{name}5", "{}", "enwiki", 2026, 3)], RESTRICTION_CHANGES).write.parquet(
            f"{base}/{name}/restriction_changes.parquet")
    for name in "aba":  # the first events come again
        found = protection.restriction_state_merge(spark, f"{base}/{name}", work=f"{base}/work")
    assert {r.page_id: r.state for r in found.collect()} == {1: "edit=autoconfirmed,move=sysop", 5: None}


def test_studies_start_from_the_reported_cohort(spark, sf001):
    path = f"{run_dir(spark, 'cohort')}/listed_pages.parquet"
    found = reports.cohort_from_reports(spark, sf001, path=path)
    assert found.where(F.col("first_date").isNotNull()).count() == spark.read.parquet(path).count()
    assert studies.edit_study(spark, sf001, cohort=path).count() == 4
