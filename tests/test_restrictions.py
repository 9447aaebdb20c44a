import datetime as dt

from trafficlens.operators import restrictions as RS
from trafficlens.plans import protection_study as P5
from trafficlens.sources.tables import RESTRICTION_CHANGES, RESTRICTION_DUMP_LINES

START = dt.date(2020, 4, 1)
LISTED = "pageid bigint, first_date string, watchers bigint, visitingwatchers bigint"


def _dump(spark, lines, day=START):
    return spark.createDataFrame([(i + 1, day, text) for i, text in enumerate(lines)], RESTRICTION_DUMP_LINES)


def _tuple(page, ptype, level, expiry="'infinity'"):
    return f"({page},'{ptype}','{level}',0,NULL,{expiry},{page * 10})"


def test_dump_parsing(spark):
    prefix = RS.INSERT_PREFIX
    lines = [
        "-- MySQL dump",
        "CREATE TABLE `page_restrictions` (",
        prefix + "(1,'edit','sysop',0,NULL,'infinity',5),(2,'mo\\'ve),(','auto',1,3,'20260101000000',6),"
                 "(3,'a\\\\b','',0,NULL,NULL,7);",
        "INSERT INTO `other` VALUES (9,'edit','sysop',0,NULL,'infinity',1);",
        prefix + "(4,'edit','sysop',0,NULL,'0',8);",
    ]
    got = [tuple(r) for r in RS.scan_restriction_dump(_dump(spark, lines)).orderBy("line_id", "pos").collect()]
    assert got == [
        (START, 3, 1, 1, "edit", "sysop", 0, None, "infinity", 5),
        (START, 3, 2, 2, "mo've),(", "auto", 1, 3, "20260101000000", 6),
        (START, 3, 3, 3, "a\\b", "", 0, None, None, 7),
        (START, 5, 1, 4, "edit", "sysop", 0, None, "0", 8),
    ]


def test_expiry_rules(spark):
    prefix = RS.INSERT_PREFIX
    expiries = ["'20200414235959'", "'20200415000000'", "'infinity'", "'0'", "NULL"]
    lines = [prefix + ",".join(_tuple(i + 1, "edit", "sysop", e) for i, e in enumerate(expiries)) + ";"]
    tuples = RS.scan_restriction_dump(_dump(spark, lines))
    listed = spark.createDataFrame([(p, "2020_04_15", None, None) for p in range(1, 6)] * 2, LISTED)
    kept = sorted(r.pr_page for r in RS.unexpired_restrictions(tuples, listed).collect())
    assert kept == [2, 3, 4, 5]
    assert RS.restrict_to_cohort(tuples, listed).count() == 5


def _change(page, when, restrictions, eid, year=2020, month=4):
    return (page, when, eid, restrictions, "enwiki", year, month)


def test_state_cases(spark):
    prefix = RS.INSERT_PREFIX
    lines = [prefix + ",".join([_tuple(4, "edit", "autoconfirmed"), _tuple(5, "edit", "sysop")]) + ";",
             prefix + _tuple(6, "edit", "autoconfirmed") + "," + _tuple(6, "edit", "sysop") + ";"]
    tuples = RS.scan_restriction_dump(_dump(spark, lines))
    changes = spark.createDataFrame([
        _change(2, "2020-04-15T23:00:00Z", '{"edit": "sysop"}', "e1"),
        _change(3, "2020-04-16T00:00:00.250Z", '{"edit": "sysop"}', "e2"),
        _change(4, "2020-04-16T10:00:00Z", '{"edit": "sysop"}', "e3"),
        _change(5, "2020-04-16T10:00:00Z", '{"edit": ""}', "e4"),
        _change(5, "2020-04-16T10:00:00Z", '{"edit": ""}', "e4"),              # a repeated event
        _change(7, "2020-04-14T10:00:00Z", '{"edit": "sysop"}', "e5", month=5),  # arrived late
        _change(7, "2020-04-14T09:00:00Z", '{"edit": "autoconfirmed"}', "e6"),
        _change(8, "2020-04-10T09:00:00Z", '{"edit": "sysop"}', "e7", month=2),  # before the start month
        _change(9, "2020-04-15T23:00:00Z", '{"move": "sysop"}', "e8"),          # not a listed page
    ], RESTRICTION_CHANGES)
    listed = spark.createDataFrame([(p, "2020_04_15", None, None) for p in range(1, 9)], LISTED)
    states = P5.page_states(listed, tuples, changes, START, "enwiki", (2020, 3))
    study = {r.pageid: r for r in P5.study_rows(states).collect()}
    assert (study[1].at_start, study[1].after_post, study[1].direction) == (None, None, "same")
    assert (study[2].at_start, study[2].after_post, study[2].direction) == ("edit=sysop", "edit=sysop", "same")
    assert (study[3].at_start, study[3].after_post, study[3].direction) == (None, "edit=sysop", "increased")
    assert (study[3].added, study[3].removed) == ("edit=sysop", None)
    assert (study[4].at_start, study[4].after_post) == ("edit=autoconfirmed", "edit=sysop")
    assert (study[4].direction, study[4].added, study[4].removed) == ("same", "edit=sysop", "edit=autoconfirmed")
    assert (study[5].at_start, study[5].after_post, study[5].direction) == ("edit=sysop", "edit=", "same")
    assert (study[5].added, study[5].removed) == ("edit=", "edit=sysop")
    # The later tuple in file order wins in the snapshot.
    assert study[6].at_start == "edit=sysop"
    # Events apply by event time, whatever their arrival partition.
    assert study[7].at_start == "edit=sysop"
    assert study[8].at_start is None

    n = 8
    direction = {r.direction: (r.n, r.label) for r in P5.protection_direction(spark, P5.study_rows(states), n).collect()}
    assert direction == {"same": (7, "7 (0.875)"), "increased": (1, "1 (0.125)"), "decreased": (0, "0 (0.000)")}
    diff = {(r.kind, r.entries): r.n for r in P5.protection_diff_counts(P5.study_rows(states), n).collect()}
    assert diff[("unchanged", None)] == 5
    assert diff[("added", "edit=sysop")] == 2
    freq = P5.state_frequencies(P5.study_rows(states), n).collect()
    for phase in ("at_start", "after_post"):
        assert abs(sum(r.share for r in freq if r.phase == phase) - 1.0) < 1e-9


def test_snapshot_state_and_merge(spark):
    prefix = RS.INSERT_PREFIX
    lines = [prefix + _tuple(1, "move", "sysop") + "," + _tuple(1, "edit", "autoconfirmed") + ";"]
    tuples = RS.scan_restriction_dump(_dump(spark, lines))
    snap = {r.page_id: (r.state, r.n_types) for r in RS.snapshot_state(tuples).collect()}
    assert snap == {1: ("edit=autoconfirmed,move=sysop", 2)}
