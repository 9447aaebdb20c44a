import datetime as dt

from trafficlens.operators import page_info as PI
from trafficlens.sources.tables import PAGE_INFO_RESPONSES

T = dt.datetime


def _responses(spark, rows):
    return spark.createDataFrame(rows, PAGE_INFO_RESPONSES)


def test_flatten_valid_bodies_only(spark):
    # Response bodies below are made up for the test.
    ok = ('{"batchcomplete": true, "query": {"pages": [{"pageid": 1, "ns": 0, "title": "Caf\\u00e9, l\'Ours",'
          ' "watchers": 40, "visitingwatchers": 31}, {"pageid": 2, "missing": true}, '
          '{"pageid": 3, "ns": 0, "title": "Café, l\'Ours"}]}}')
    rows = [
        (1, "en", T(2026, 3, 2, 4), ok),
        (2, "en", T(2026, 3, 2, 5), '{"error": {"code": "maxlag"}}'),
        (3, "en", T(2026, 3, 2, 6), '{"batchcomplete": true, "query": {"pages": [{"pageid": 9, "ns": 0'),
        (4, "en", T(2026, 3, 3, 4), ok),
    ]
    entries = PI.flatten_page_info(_responses(spark, rows))
    got = sorted((r.response_id, r.page_id, r.title, r.watchers, r.visitingwatchers, r.missing)
                 for r in entries.collect())
    assert got == [
        (1, 1, "Café, l'Ours", 40, 31, False), (1, 2, None, None, None, True), (1, 3, "Café, l'Ours", None, None, False),
        (4, 1, "Café, l'Ours", 40, 31, False), (4, 2, None, None, None, True), (4, 3, "Café, l'Ours", None, None, False),
    ]
    bad = sorted(r.response_id for r in PI.invalid_responses(_responses(spark, rows)).collect())
    assert bad == [2, 3]


def test_upsert_keeps_newest_in_any_order(spark):
    def body(title, watchers):
        return f'{{"query": {{"pages": [{{"pageid": 7, "ns": 0, "title": "{title}", "watchers": {watchers}}}]}}}}'
    rows = [
        (1, "en", T(2026, 3, 2), body("v1", 31)),
        (2, "en", T(2026, 3, 4), body("v3", 33)),
        (3, "en", T(2026, 3, 3), body("v2", 32)),
        (5, "en", T(2026, 3, 4), body("v4", 34)),   # same time, larger response id wins
        (4, "de", T(2026, 3, 1), body("de", 99)),
    ]
    entries = PI.flatten_page_info(_responses(spark, rows))
    one = {(r.lang, r.page_id): r.title for r in PI.upsert_page_info(None, entries).collect()}
    assert one == {("en", 7): "v4", ("de", 7): "de"}
    first = PI.upsert_page_info(None, entries.where("response_id in (2, 5)"))
    both = PI.upsert_page_info(first, entries.where("response_id in (1, 3, 4)"))
    assert {(r.lang, r.page_id): (r.title, r.watchers) for r in both.collect()} == {
        ("en", 7): ("v4", 34), ("de", 7): ("de", 99)}
