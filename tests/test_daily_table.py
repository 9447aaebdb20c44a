import datetime as dt

from trafficlens.session import run_dir, unique_name
from trafficlens.sources import daily_table as DT

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
SCHEMA = ("source string, lang string, page_id bigint, sviews_desktop bigint, sviews_mobile bigint, "
          "total_views bigint, year int, month int, day int")


def _rows(spark, items):
    return spark.createDataFrame(
        [("Reddit", "en", p, v, 0, None, d.year, d.month, d.day) for d, p, v in items], SCHEMA)


def _table(spark):
    name = unique_name("daily_test")
    DT.create_daily_table(spark, name, run_dir(spark, "daily_test"))
    DT.create_daily_table(spark, name, run_dir(spark, "daily_test"))  # creating again is a no-op
    return name


def _content(spark, table):
    return sorted((r.year, r.month, r.day, r.page_id, r.sviews_desktop) for r in spark.table(table).collect())


def test_overwrite_day_replaces_only_that_day(spark):
    t = _table(spark)
    DT.overwrite_day(spark, _rows(spark, [(D1, 1, 10)]), t, D1)
    DT.overwrite_day(spark, _rows(spark, [(D2, 2, 20)]), t, D2)
    DT.overwrite_day(spark, _rows(spark, [(D2, 3, 30)]), t, D2)
    DT.overwrite_day(spark, _rows(spark, [(D2, 3, 30)]), t, D2)
    assert _content(spark, t) == [(2026, 3, 1, 1, 10), (2026, 3, 2, 3, 30)]
    # A rerun with no rows clears the day and leaves the other day.
    DT.overwrite_day(spark, _rows(spark, []), t, D2)
    assert _content(spark, t) == [(2026, 3, 1, 1, 10)]


def test_backfill_resumes_and_replaces(spark):
    t = _table(spark)
    work = run_dir(spark, "backfill_test")
    calls = []

    def compute(days):
        calls.append(list(days))
        return _rows(spark, [(d, d.day, d.day * 10) for d in days if d != D2])

    days = [D1, D2, dt.date(2026, 3, 3)]
    # A first run that stops after the first batch.
    DT.backfill(spark, compute, t, days[:1], work, days_per_batch=1)
    written = DT.backfill(spark, compute, t, days, work, days_per_batch=2)
    assert written == [D2, dt.date(2026, 3, 3)]
    assert _content(spark, t) == [(2026, 3, 1, 1, 10), (2026, 3, 3, 3, 30)]
    # Nothing left to do on a further run; a redo replaces a finished day.
    assert DT.backfill(spark, compute, t, days, work) == []
    DT.backfill(spark, lambda ds: _rows(spark, []), t, days, work, redo=[D1])
    assert _content(spark, t) == [(2026, 3, 3, 3, 30)]


def test_scan_daily_crosses_month_end(spark):
    t = _table(spark)
    feb = dt.date(2026, 2, 28)
    DT.overwrite_day(spark, _rows(spark, [(feb, 1, 5)]), t, feb)
    DT.overwrite_day(spark, _rows(spark, [(D1, 2, 6)]), t, D1)
    DT.overwrite_day(spark, _rows(spark, [(D2, 3, 7)]), t, D2)
    got = sorted((r.date, r.page_id) for r in DT.scan_daily(spark.table(t), D1, "en").collect())
    assert got == [(feb, 1), (D1, 2)]


def test_invalid_dates_are_refused():
    import pytest

    for bad in ["2026-02-30", "2026/03/01", "yesterday", 20260301]:
        with pytest.raises(ValueError):
            DT.as_date(bad)
