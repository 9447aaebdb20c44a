import datetime as dt
import random

from pyspark.sql import functions as F

from trafficlens.operators import revisions as RV
from trafficlens.plans.edit_study import edit_metrics
from tests import helpers as H

T = dt.datetime
LISTED = "pageid bigint, first_date string, watchers bigint, visitingwatchers bigint"


def _listed(spark, rows):
    return spark.createDataFrame([(p, d, None, None) for p, d in rows], LISTED)


def _metrics(spark, listed_rows, revision_rows):
    out = edit_metrics(_listed(spark, listed_rows), H.revisions(spark, revision_rows))
    return {r.pageid: (r.edits_before, r.edits_after, r.reverts_before, r.reverts_after) for r in out.collect()}


def test_window_edges(spark):
    rows = [
        (1, 10, T(2020, 3, 20), "a"), (1, 11, T(2020, 4, 10), "b"), (1, 12, T(2020, 4, 15), "c"),
        (1, 13, T(2020, 4, 29), "d"), (1, 14, T(2020, 4, 29, 0, 0, 1), "e"),
        (2, 20, T(2020, 3, 20), "a"),                                  # only the anchor before the window
        (3, 30, T(2020, 4, 10), "a"),                                  # first revision inside the window
        (4, 40, T(2020, 3, 1), "a"), (4, 41, T(2020, 4, 16), None),    # a window revision without checksum
        (1, 11, T(2020, 4, 10), "b"),                                  # a repeated row counts once
    ]
    got = _metrics(spark, [(p, "2020_04_15") for p in (1, 2, 3, 4, 5)] + [(1, "2020_04_15")], rows)
    assert got[1][:2] == (2, 2)
    assert got[2][:2] == (1, 0)
    assert got[3] == (None, None, None, None)
    assert got[4] == (None, None, None, None)
    assert got[5] == (None, None, None, None)


def _revert_count(spark, shas, radius=15):
    rows = [(1, i + 1, T(2020, 1, 1) + dt.timedelta(hours=i), s) for i, s in enumerate(shas)]
    flagged = RV.identity_reverts(H.revisions(spark, rows), radius)
    return flagged.where("is_revert").count()


def test_identity_revert_examples(spark):
    assert _revert_count(spark, ["A", "A"]) == 0
    assert _revert_count(spark, ["A", "B", "A"]) == 1
    assert _revert_count(spark, ["A", "B", "A", "A"]) == 1
    assert _revert_count(spark, ["A", "B", "A", "B"]) == 2
    assert _revert_count(spark, ["A"] + [f"x{i}" for i in range(15)] + ["A"]) == 1
    assert _revert_count(spark, ["A"] + [f"x{i}" for i in range(16)] + ["A"]) == 0


def test_reverts_are_detected_per_side(spark):
    rows = [(1, 1, T(2020, 3, 20), "A"), (1, 2, T(2020, 4, 10), "B"), (1, 3, T(2020, 4, 20), "A")]
    assert _metrics(spark, [(1, "2020_04_15")], rows)[1] == (2, 1, 0, 0)


def _brute_reverts(seq, radius):
    """Reference model: revert when the nearest earlier equal checksum is 2..radius+1 places back."""
    out = []
    for i, s in enumerate(seq):
        prev = [j for j in range(i) if seq[j] == s]
        k = i - prev[-1] if prev else None
        out.append(s is not None and k is not None and 2 <= k <= radius + 1)
    return out


def test_identity_reverts_match_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for page in range(1, 9):
        n = rng.randint(1, 40)
        seq = [rng.choice(["a", "b", "c", "d", None]) for _ in range(n)]
        ids = sorted(rng.sample(range(page * 1000, page * 1000 + 500), n))
        for rid, s in zip(ids, seq):
            rows.append((page, rid, T(2020, 1, 1) + dt.timedelta(minutes=rid), s))
        for rid, flag in zip(ids, _brute_reverts(seq, 3)):
            expected[rid] = flag
    rng.shuffle(rows)
    df = H.revisions(spark, rows).repartition(3)
    got = {r.revid: r.is_revert for r in RV.identity_reverts(df, 3).collect()}
    assert got == expected


def test_as_of_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for page in range(1, 6):
        for k in range(rng.randint(0, 12)):
            rows.append((page, page * 100 + k, T(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 30)), "s"))
    revs = H.revisions(spark, rows)
    probes_py = [(p, T(2020, 1, 1) + dt.timedelta(days=d)) for p in range(1, 7) for d in (0, 10, 20, 40)]
    probes = spark.createDataFrame(probes_py, "pageid bigint, probe_time timestamp_ntz")
    got = {(r.pageid, r.probe_time): r.revid for r in RV.revision_as_of(probes, revs).collect()}
    for p, t in probes_py:
        cands = [(ts, rid) for pg, rid, ts, _ in rows if pg == p and ts <= t]
        assert got[(p, t)] == (max(cands)[1] if cands else None)


def test_order_check_and_first_revision(spark):
    rows = [(1, 1, T(2020, 1, 2), "a"), (1, 2, T(2020, 1, 1), None), (1, 3, T(2020, 1, 3), "c"),
            (2, 5, T(2020, 1, 1), "x")]
    problems = sorted((r.revid, r.problem, r.prev_revid) for r in
                      RV.check_revision_order(H.revisions(spark, rows)).collect())
    assert problems == [(2, "no_sha1", None), (2, "order", 1)]
    first = {r.page_id: (r.revid, r.n_revisions) for r in RV.first_revision(H.revisions(spark, rows)).collect()}
    assert first == {1: (2, 3), 2: (5, 1)}


def test_history_is_ordered_and_null_without_bound(spark):
    rows = [(1, 3, T(2020, 4, 2), "c"), (1, 1, T(2020, 3, 1), "a"), (1, 2, T(2020, 3, 30), "b"),
            (1, 4, T(2020, 5, 20), "d")]
    listed = _listed(spark, [(1, "2020_04_15"), (2, "2020_04_15")])
    pages = RV.cohort(listed)
    revs = H.revisions(spark, rows)
    bounds = RV.study_window_bounds(pages, revs)
    hist = {r.pageid: r for r in RV.revision_history(pages, RV.revisions_between(bounds, revs)).collect()}
    assert [h.revid for h in hist[1].history] == [2, 3]
    assert hist[1].n_revisions == 2
    assert hist[2].history is None and hist[2].n_revisions is None
    b = {r.pageid: r for r in bounds.collect()}
    assert (b[1].revid_two_weeks_prior, b[1].revid_two_weeks_later) == (2, 3)
    assert b[1].first_date == dt.date(2020, 4, 15)


def test_no_python_or_cartesian_in_edit_plan(spark):
    rows = [(1, 1, T(2020, 3, 1), "a")]
    plan = edit_metrics(_listed(spark, [(1, "2020_04_15")]), H.revisions(spark, rows))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert plan.where(F.col("pageid") == 1).count() == 1
