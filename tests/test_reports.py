import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import reports as RP
from trafficlens.session import run_dir
from trafficlens.sources import files as FS

DAILY = ("date date, source string, lang string, page_id bigint, sviews_desktop bigint, sviews_mobile bigint, "
         "total_views bigint")
ENTRIES = ("response_id bigint, lang string, fetched_at timestamp_ntz, page_id bigint, title string, "
           "watchers bigint, visitingwatchers bigint, missing boolean")
D = dt.date(2020, 3, 1)
Y = dt.date(2020, 2, 29)


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY)


def test_privacy_threshold_floor(spark):
    daily = _daily(spark, [])
    with pytest.raises(ValueError):
        RP.privacy_filter(daily, 499)
    RP.privacy_filter(daily, 200, floor=100)


def test_day_over_day_rules(spark):
    daily = _daily(spark, [
        (D, "Reddit", "en", 1, 500, 0, 900),      # exactly 500: hidden
        (D, "Reddit", "en", 2, 501, 0, None),     # shown, yesterday hidden (500)
        (Y, "Reddit", "en", 2, 400, 100, 1),
        (D, "Reddit", "en", 3, 300, 300, 7),      # shown, yesterday shown
        (Y, "Reddit", "en", 3, 600, 0, 1),
        (D, "Reddit", "en", 4, 600, 0, 7),        # data only two days ago
        (dt.date(2020, 2, 28), "Reddit", "en", 4, 900, 0, 1),
        (D, "Reddit", "de", 3, 700, 0, 7),        # other language: never matched to en
        (Y, "Twitter", "en", 3, 900, 0, 1),       # other platform: not matched
    ])
    out = {(r.lang, r.page_id): (r.sviews, r.sviewsyesterday, r.total_views)
           for r in RP.day_over_day(daily).where(F.col("date") == D).collect()}
    assert out == {("en", 2): (501, 0, None), ("en", 3): (600, 600, 7), ("en", 4): (600, 0, 7),
                   ("de", 3): (700, 0, 7)}
    # The first day of the data has no previous day: yesterday is 0.
    first = RP.day_over_day(daily).where(F.col("date") == dt.date(2020, 2, 28)).collect()
    assert [(r.page_id, r.sviewsyesterday) for r in first] == [(4, 0)]


def test_enrich_page_info_defaults_and_newest_entry(spark):
    rows = spark.createDataFrame(
        [(D, "en", "Reddit", p, 600, 0, 1) for p in (1, 2, 3, 4)] + [(D, "de", "Reddit", 1, 600, 0, 1)],
        "date date, lang string, source string, page_id bigint, sviews bigint, sviewsyesterday bigint, "
        "total_views bigint")
    t = dt.datetime
    entries = spark.createDataFrame([
        (1, "en", t(2020, 3, 1, 5), 1, "Old", 40, 31, False),
        (2, "en", t(2020, 3, 2, 5), 1, "New, it's", 50, None, False),
        (3, "en", t(2020, 3, 3, 0, 0), 1, "Too late", 99, 99, False),   # fetched at D+2 00:00: not used
        (4, "en", t(2020, 3, 2, 5), 2, None, None, None, True),           # deleted page
        (5, "en", t(2020, 3, 2, 5), 3, "Hidden", None, None, False),      # counts hidden by the service
        (6, "de", t(2020, 3, 2, 5), 1, "Deutsch", 77, 66, False),
    ], ENTRIES)
    out = {(r.lang, r.page_id): (r.page_title, r.watchers, r.visitingwatchers)
           for r in RP.enrich_page_info(rows, entries).collect()}
    assert out == {("en", 1): ("New, it's", 50, 0), ("en", 2): ("--", 0, 0), ("en", 3): ("Hidden", 0, 0),
                   ("en", 4): ("--", 0, 0), ("de", 1): ("Deutsch", 77, 66)}


REPORT = ("date date, lang string, source string, page_id bigint, sviews bigint, sviewsyesterday bigint, "
          "total_views bigint, watchers bigint, visitingwatchers bigint, page_title string")


def test_rank_ties_and_rendered_document(spark):
    report = spark.createDataFrame([
        (D, "en", "Twitter", 9, 700, 0, None, 0, 0, "Zeta, the 'one'"),
        (D, "en", "Reddit", 9, 700, 650, 5000, 45, 31, "Zeta, the 'one'"),
        (D, "en", "Facebook", 3, 900, 0, 1200, 120, 0, "東京"),
    ], REPORT)
    days = spark.createDataFrame([(D, "en"), (D, "de")], "date date, lang string")
    docs = {r.lang: (r.n_rows, r.doc) for r in RP.assemble_report(days, report).collect()}
    header = (
        "== Top articles by platform traffic on 2020-03-01 ==\n"
        "Last updated on ~~~~~\n"
        "\n"
        '{| class="wikitable sortable"\n'
        "!Rank\n!Platform\n!Article\n"
        "!Platform traffic 03-01\n!Platform traffic 02-29\n!All traffic 03-01\n"
        "!Watchers\n!Visiting watchers\n"
    )
    body = (
        "|-\n|1\n|Facebook\n|[[w:東京|東京]]\n|900\n|< 500\n|1200\n|120\n|< 30\n"
        "|-\n|2\n|Reddit\n|[[w:Zeta, the 'one'|Zeta, the 'one']]\n|700\n|650\n|5000\n|45\n|31\n"
        "|-\n|3\n|Twitter\n|[[w:Zeta, the 'one'|Zeta, the 'one']]\n|700\n|< 500\n|\n|< 30\n|< 30\n"
    )
    assert docs["en"] == (3, header + body + "|}")
    assert docs["de"] == (0, header + "|}")


def test_sort_report_numbers_all_rows(spark):
    rows = [(D, "en", "Reddit", p, 1000 - (p % 7), 0, None, 0, 0, "t") for p in range(40)]
    report = spark.createDataFrame(rows, REPORT).repartition(5)
    out = RP.sort_report(report).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 41))
    keys = [(-r.sviews, r.source, r.page_id) for r in out]
    assert keys == sorted(keys)


def test_report_tsv_round_trip(spark):
    titles = ["two\nlines", "NaN", "null", "--", "a,b", "it's", "tab\there", 'say "hi"', "  spaced  ", "Ελληνικά", ""]
    rows = [(D, "en", "Reddit", i, 600 + i, 0, None if i % 2 else 10, 0, 31, t) for i, t in enumerate(titles)]
    report = spark.createDataFrame(rows, REPORT)
    base = run_dir(spark, "tsv_test")
    FS.write_report_tsv(report, base, spark.createDataFrame([("en", D), ("de", D)], "lang string, date date"))
    back = FS.read_report_tsv(spark, base, D, "en")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in report.collect())
    assert FS.read_report_tsv(spark, base, D, "de").count() == 0
    lines = FS.report_lines(spark, base, D, "en").collect()
    assert len(lines) == len(titles) and {r.line.count("\t") for r in lines} == {7, 8}
    # A rewrite of one language-day leaves the others.
    FS.write_report_tsv(report.where(F.col("page_id") < 2), base)
    assert FS.read_report_tsv(spark, base, D, "en").count() == 2
    assert FS.read_report_tsv(spark, base, D, "de").count() == 0


def test_first_appearance(spark):
    report = spark.createDataFrame([
        (D, "en", "Reddit", 1, 600, 0, None, 40, 0, "a"),
        (D, "en", "Twitter", 1, 700, 0, None, 40, 0, "a"),
        (D + dt.timedelta(days=1), "en", "Reddit", 1, 600, 0, None, 99, 99, "a"),
        (D + dt.timedelta(days=1), "en", "Reddit", 2, 600, 0, None, 0, 35, "b"),
    ], REPORT)
    out = sorted(tuple(r) for r in RP.first_appearance(report).collect())
    assert out == [(1, D, 40, 0), (2, D + dt.timedelta(days=1), 0, 35)]


def test_render_single_report_matches_assembled(spark):
    report = spark.createDataFrame([
        (D, "en", "Reddit", 9, 700, 650, 5000, 45, 31, "Zeta"),
        (D, "en", "Facebook", 3, 900, 0, None, 120, 0, "Alpha"),
    ], REPORT)
    days = spark.createDataFrame([(D, "en")], "date date, lang string")
    assembled = RP.assemble_report(days, report).collect()[0]
    single = RP.render_report(report, D, "en").collect()[0]
    assert tuple(single) == tuple(assembled)
    empty = RP.render_report(report.where("false"), D, "en").collect()[0]
    assert empty.n_rows == 0 and empty.doc.endswith("!Visiting watchers\n|}")
