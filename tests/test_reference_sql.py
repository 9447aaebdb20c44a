"""Each job with a reference SQL file gives the same rows as DuckDB running that SQL on the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from trafficlens.jobs import protection, referrals, reference_sql, reports, streams, studies
from trafficlens.sources.tables import SCHEMAS

JOB_MODULES = [referrals, reports, studies, protection, streams]
SQL = reference_sql()


def _job(name):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if job is not None and job.__module__ == module.__name__:
            return job
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def sf_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    for name in SCHEMAS:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, con, sf_dir, name):
    expected_rel = con.sql(SQL[name])
    expected_cols = expected_rel.columns
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rel.fetchall()), key=_key)
    df = _job(name)(spark, sf_dir)
    assert df.columns == expected_cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(expected)
    assert got == expected
