"""The edit study kept up to date, platforms within episodes, and what stored tables give without the log; all rows are made up."""

import datetime as dt
import random

import pytest

from tests import helpers
from trafficlens.jobs import reports, studies
from trafficlens.operators import stored_reports as SR
from trafficlens.plans.edit_study import METRICS, edit_metrics
from trafficlens.plans.edit_update import update_edit_study
from trafficlens.plans.edits_by_platform import edits_by_platform
from trafficlens.session import run_dir
from trafficlens.sources.tables import LISTED_PAGES, PAGE_INFO_RESPONSES, REPORT_LINES, REVISIONS


def D(day, month=3):
    return dt.date(2026, month, day)


@pytest.mark.parametrize("seed", [1, 2])
def test_updates_equal_a_study_of_everything(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2026, 2, 1)
    revs, revid = [], 0
    for hours in sorted(rng.uniform(0, 90 * 24) for _ in range(900)):
        revid += 1
        # Some revisions are dated much later than their number says, and some checksums return.
        late = rng.choice([0, 0, 0, 0, 500])
        revs.append((rng.randrange(12), revid, start + dt.timedelta(hours=hours + late), rng.choice("abcdef") if revid % 90 else None))
    listed = [(page, (D(1) + dt.timedelta(days=rng.randrange(45))).strftime("%Y_%m_%d"), 0, 0) for page in range(10)]
    revisions, pages = helpers.revisions(spark, revs + revs[:50]), spark.createDataFrame(listed, LISTED_PAGES)
    expected = {tuple(r) for r in edit_metrics(pages, revisions).collect()}

    base, before = run_dir(spark, "updates"), dt.date(2026, 1, 1)
    for run, until in enumerate((D(15), D(30), dt.date(2026, 6, 1))):
        new = [r for r in revs if before <= r[2].date() < until]
        own = [p for p in listed if before <= dt.datetime.strptime(p[1], "%Y_%m_%d").date() < until]
        found = update_edit_study(spark.createDataFrame(own, LISTED_PAGES), helpers.revisions(spark, new), f"{base}/{run}", until,
                                  previous=f"{base}/{run - 1}" if run else None)
        before = until
    assert {tuple(r)[:6] for r in found.collect()} == expected
    last = {r.pageid: r for r in spark.read.parquet(f"{base}/1/study_table").collect()}
    for r in found.collect():
        same = r.pageid in last and all(r[m] == last[r.pageid][m] for m in METRICS)
        assert r.changed != same
    assert spark.read.parquet(f"{base}/2/statistics").count() == 4
    nothing = update_edit_study(pages.limit(0), revisions.limit(0), f"{base}/idle", "2026-06-01", previous=f"{base}/2")
    assert {tuple(r)[:6] for r in nothing.collect()} == expected and nothing.where("changed").count() == 0


def _rows(spark, rows):
    lines = [(n, lang, day, f"{source}\t{page}\t{views}\t0\t\t\t\t") for n, (lang, day, source, page, views) in enumerate(rows)]
    return SR.report_rows(spark.createDataFrame(lines, REPORT_LINES))


def test_platforms_that_follow_others(spark):
    rows = _rows(spark, [
        ("en", D(30), "Reddit", 1, 600), ("en", D(30), "TikTok", 1, 600), ("en", D(31), "TikTok", 1, 600), ("en", D(1, 4), "YouTube", 1, 600),
        ("en", D(5, 4), "Reddit", 1, 600), ("en", D(6, 4), "Reddit", 1, 600), ("fr", D(30), "Reddit", 1, 600), ("fr", D(31), "YouTube", 1, 600)])
    found = {(r.from_source, r.to_source): (r.n_episodes, round(r.share, 6), r.mean_days) for r in SR.platform_spread(rows).collect()}
    assert found == {("Reddit", "YouTube"): (2, round(2 / 3, 6), 1.5), ("TikTok", "YouTube"): (1, 1.0, 2.0)}
    assert SR.platform_spread(rows.limit(0)).count() == 0


def test_edits_after_a_platforms_attention(spark):
    rows = _rows(spark, [("en", D(20), "Reddit", 1, 600), ("en", D(20), "TikTok", 1, 501), ("en", D(21), "YouTube", 1, 900), ("en", D(30), "Reddit", 2, 700)])
    at = [(1, 1), (1, 21), (1, 22), (2, 2), (2, 3)]
    revs = [(page, n, dt.datetime(2026, 3, day), str(n)) for n, (page, day) in enumerate(at)] + [(9, 99, dt.datetime(2026, 4, 5), "x")]
    found = {r.source: tuple(r)[1:] for r in edits_by_platform(rows, helpers.revisions(spark, revs)).collect()}
    # Page 2's two weeks aren't over yet; YouTube wasn't the first.
    assert found == {"Reddit": (1, 600, 1.0, 0.0), "TikTok": (1, 501, 1.0, 0.0), "YouTube": (0, 0, None, None)}


def test_reports_from_stored_tables_need_no_log(spark, tmp_path):
    daily = [("Reddit", "en", 7, 400, 200, 900, 2026, 3, 31), ("Reddit", "en", 7, 700, 0, None, 2026, 4, 1), ("Reddit", "en", 8, 500, 0, 1, 2026, 4, 1),
             ("Reddit", "fr", 7, 1, 1, 5, 2026, 4, 1)]
    table = spark.createDataFrame(daily * 2, "source string, lang string, page_id long, sviews_desktop long, sviews_mobile long, "
                                             "total_views long, year int, month int, day int")
    table.write.parquet(f"{tmp_path}/daily_traffic.parquet")
    body = '{"query": {"pages": [{"pageid": 7, "ns": 0, "title": "Seven", "watchers": 70}]}}'
    spark.createDataFrame([(1, "en", dt.datetime(2026, 4, 1), body)], PAGE_INFO_RESPONSES).write.parquet(f"{tmp_path}/page_info_responses.parquet")
    folder = run_dir(spark, "reports")
    found = reports.reports_from_daily_table(spark, str(tmp_path), folder=folder)
    assert sorted(map(tuple, found.collect())) == [(D(31), "en", "Reddit", 7, 600, 0, 900, 70, 0, "Seven"),
                                                   (D(1, 4), "en", "Reddit", 7, 700, 600, None, 70, 0, "Seven")]
    with pytest.raises(ValueError):
        reports.reports_from_daily_table(spark, str(tmp_path), privacy_threshold=10)
    # One report from the stored table, then documents from the folder, an empty one included.
    table.distinct().write.option("path", f"{tmp_path}/stored").saveAsTable("stored_daily")
    one = reports.daily_report(spark, str(tmp_path), lang="en", table="stored_daily")
    assert [tuple(r) for r in one.collect()] == [(D(1, 4), "en", "Reddit", 7, 700, 600, None, 70, 0, "Seven")]
    (doc,) = reports.rendered_report(spark, "no log here", "2026-04-01", folder=folder).collect()
    assert doc.n_rows == 1 and "[[w:Seven|Seven]]" in doc.doc
    assert reports.rendered_report(spark, "no log here", "2026-04-01", "fr", folder=folder).first().n_rows == 0


def test_edit_study_reads_the_revisions_once(spark, tmp_path, monkeypatch):
    """Reads of the table are counted by an accumulator that every row passes."""
    revs = [(1, n, dt.datetime(2026, 3, 1 + n), str(n % 5)) for n in range(28)]
    spark.createDataFrame([(1, "2026_03_15", 0, 0)], LISTED_PAGES).write.parquet(f"{tmp_path}/listed_pages.parquet")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counted = spark.createDataFrame(revs, REVISIONS).mapInArrow(count, REVISIONS)
    monkeypatch.setattr(studies.common, "revisions", lambda *_: counted)
    rows = {r.metric: r.mean for r in studies.edit_study(spark, str(tmp_path)).collect()}
    assert rows["edits_before"] == 14 and seen.value == len(revs)
