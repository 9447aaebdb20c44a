import datetime as dt

from pyspark.sql import functions as F

from trafficlens.plans.daily_referrals import daily_referrals
from trafficlens.session import run_dir, unique_name
from trafficlens.sources.tables import RESTRICTION_CHANGES
from trafficlens.streaming.referral_counts import run_referral_stream
from trafficlens.streaming.restriction_state import run_restriction_stream
from tests import helpers as H

FB = "https://m.facebook.com/"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_referral_stream_resumes_exactly_once(spark):
    data = run_dir(spark, "stream_input")
    days = [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
    parts = [
        H.requests(spark, [(days[0], FB, "en", 1, "desktop", 3), (days[1], FB, "en", 1, "mobile web", 2)]),
        H.requests(spark, [(days[1], FB, "en", 1, "desktop", 2), (days[0], FB, "de", 2, "desktop", 3)]),
        H.requests(spark, [(days[3], FB, "en", 1, "desktop", 4), (days[1], FB, "en", 1, "desktop", 1)]),
    ]
    hourly = H.hourly(spark, [(days[1], "en.wikipedia", 1, 70, 0, "user")])
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(f"{data}/pageview_requests.parquet")
    work, table = run_dir(spark, "stream_work"), unique_name("stream_daily")
    run_referral_stream(spark, data, hourly, table, work, data_threshold=2, max_files_per_trigger=1)
    # More input arrives; the same job resumes from its checkpoint.
    parts[2].coalesce(1).write.mode("append").parquet(f"{data}/pageview_requests.parquet")
    out = run_referral_stream(spark, data, hourly, table, work, data_threshold=2, max_files_per_trigger=1)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    expected = daily_referrals(everything, hourly, None, "*", 2)
    assert _rows(out) == _rows(expected)
    # A rerun with no new input changes nothing.
    again = run_referral_stream(spark, data, hourly, table, work, data_threshold=2, max_files_per_trigger=1)
    assert _rows(again) == _rows(expected)
    day2 = out.where((F.col("day") == 2) & (F.col("lang") == "en")).collect()
    assert [(r.sviews_desktop, r.sviews_mobile, r.total_views) for r in day2] == [(3, 2, 70)]


def test_restriction_stream_orders_by_event_time(spark):
    data = run_dir(spark, "stream_changes")
    batches = [
        [(1, "2026-03-05T10:00:00Z", "a", '{"edit": "sysop"}', "enwiki", 2026, 3)],
        [(1, "2026-03-04T10:00:00Z", "b", '{"edit": "autoconfirmed", "move": "sysop"}', "enwiki", 2026, 3),
         (1, "2026-03-05T10:00:00Z", "a", '{"edit": "sysop"}', "enwiki", 2026, 3),
         (1, "2026-03-06T09:00:00.500Z", "c", '{"move": ""}', "dewiki", 2026, 3)],
    ]
    work = run_dir(spark, "restriction_work")
    spark.createDataFrame(batches[0], RESTRICTION_CHANGES).coalesce(1).write.mode("append").parquet(
        f"{data}/restriction_changes.parquet")
    run_restriction_stream(spark, data, work, max_files_per_trigger=1)
    spark.createDataFrame(batches[1], RESTRICTION_CHANGES).coalesce(1).write.mode("append").parquet(
        f"{data}/restriction_changes.parquet")
    out = {(r.database, r.page_id): (r.state, r.last_event, r.n_events)
           for r in run_restriction_stream(spark, data, work, max_files_per_trigger=1).collect()}
    assert out == {("enwiki", 1): ("edit=sysop,move=sysop", "2026-03-05T10:00:00Z", 2),
                   ("dewiki", 1): ("move=", "2026-03-06T09:00:00.500Z", 1)}
