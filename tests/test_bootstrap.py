import hashlib
import math
import random
import statistics

from trafficlens.operators.bootstrap import bootstrap_mean_ci, poisson_bootstrap_ci


def _model(values, alpha=0.01, resamples=1000, seed=42):
    """Reference model of the seeded percentile bootstrap over values indexed 0..n-1."""
    n = len(values)
    means = []
    for b in range(resamples):
        drawn = []
        for i in range(n):
            h = hashlib.md5(f"{seed}:{b}:{i}".encode()).hexdigest()[:8]
            v = values[int(h, 16) % n]
            if v is not None:
                drawn.append(v)
        if drawn:
            means.append(sum(drawn) / len(drawn))
    means.sort()
    bp = len(means)
    present = [v for v in values if v is not None]
    return sum(present) / len(present), means[int(bp * alpha / 2)], means[int(bp * (1 - alpha / 2))]


def _ci(spark, keyed, resamples=1000, partitions=3):
    df = spark.createDataFrame(keyed, "k bigint, v double").repartition(partitions)
    r = bootstrap_mean_ci(df, "k", ["v"], resamples=resamples).collect()[0]
    assert r.n == len(keyed)
    return r.n_valid, r.mean, r.lo, r.hi


def test_matches_model_with_nulls(spark):
    rng = random.Random(5)
    keys = rng.sample(range(10_000), 25)
    values = [None if rng.random() < 0.2 else float(rng.randint(0, 100)) for _ in keys]
    keyed = list(zip(keys, values))
    ordered = [v for _, v in sorted(keyed)]
    n, mean, lo, hi = _ci(spark, keyed, resamples=200)
    m_mean, m_lo, m_hi = _model(ordered, resamples=200)
    assert n == sum(v is not None for v in values)
    assert math.isclose(mean, m_mean) and math.isclose(lo, m_lo) and math.isclose(hi, m_hi)


def test_constant_values_and_partitioning(spark):
    assert _ci(spark, [(k, 3.0) for k in range(10)], resamples=100)[1:] == (3.0, 3.0, 3.0)
    keyed = [(k, float(k % 7)) for k in range(30)]
    assert _ci(spark, keyed, resamples=100, partitions=1) == _ci(spark, keyed, resamples=100, partitions=6)


def test_small_sample_with_null(spark):
    n, mean, lo, hi = _ci(spark, [(1, 1.0), (2, 3.0), (3, None)], resamples=300)
    m_mean, m_lo, m_hi = _model([1.0, 3.0, None], resamples=300)
    assert (n, mean) == (2, 2.0)
    assert (lo, hi) == (m_lo, m_hi)


def test_poisson_interval_is_close_to_normal_width(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 60)) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "k bigint, v double")
    r1 = poisson_bootstrap_ci(df.repartition(2), "k", "v").collect()[0]
    r2 = poisson_bootstrap_ci(df.repartition(7), "k", "v").collect()[0]
    assert (r1.lo, r1.hi) == (r2.lo, r2.hi)
    mean, s = statistics.fmean(values), statistics.stdev(values)
    w = 2 * 2.576 * s / math.sqrt(len(values))
    assert r1.n == 400 and math.isclose(r1.mean, mean)
    assert abs(r1.lo - (mean - w / 2)) <= 0.25 * w and abs(r1.hi - (mean + w / 2)) <= 0.25 * w
    assert r1.lo <= r1.mean <= r1.hi
