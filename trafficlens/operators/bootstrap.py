"""Bootstrap confidence intervals for means, computed as Spark jobs.

``bootstrap_mean_ci`` reproduces a seeded percentile bootstrap exactly: values
are indexed 0..n-1 by key, and replicate b draws index
``int(md5('seed:b:i')[:8], 16) mod n`` for i in 0..n-1. The n x B draws are
generated by ``spark.range`` (no cross join), joined to the values on the drawn
index, and averaged per replicate; every metric is handled in the same pass.
Values of a checked size are broadcast, so only partial sums are shuffled.

``poisson_bootstrap_ci`` needs no index: each value gets an independent
Poisson(1) weight per replicate from a hash of (seed, replicate, key), so the
result does not depend on partitioning and scales with the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.operators.indexing import broadcast_if_small, with_row_index_and_count


def _draw_index(seed: int, b, i, n: int):
    key = F.concat(F.lit(f"{seed}:"), b.cast("string"), F.lit(":"), i.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(n))


def bootstrap_mean_ci(values: DataFrame, key: str, metrics: list[str], alpha: float = settings.ALPHA,
                      resamples: int = settings.RESAMPLES, seed: int = settings.SEED) -> DataFrame:
    """Mean and percentile-bootstrap bounds of each metric column of ``values`` (one row per key).

    NULL values are drawn but skipped in each replicate mean; replicates that
    drew only NULLs are left out. The bounds are the sorted replicate means at
    zero-based positions floor(B' * alpha / 2) and floor(B' * (1 - alpha / 2)).
    Returns (metric, n, n_valid, mean, lo, hi): n values were indexed, n_valid of them not NULL.
    """
    spark = values.sparkSession
    indexed, n = with_row_index_and_count(
        values.select(key, *(F.col(m).cast("double").alias(f"v{k}") for k, m in enumerate(metrics))), [F.col(key)], "_i", start=0)
    if n == 0:
        return spark.createDataFrame([(m, 0, 0, None, None, None) for m in metrics],
                                     "metric string, n bigint, n_valid bigint, mean double, lo double, hi double")

    def by_metric(*parts: str) -> Column:
        """One row for each metric from columns that end in its number."""
        return F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), *(F.col(f"{p}{k}").alias(p) for p in parts))
                                  for k, m in enumerate(metrics))))

    stats = indexed.agg(F.count("*").alias("n"), *(f(f"v{k}").alias(f"{name}{k}") for k in range(len(metrics))
                                                   for name, f in (("n_valid", F.count), ("mean", F.avg)))
                        ).select("n", by_metric("n_valid", "mean"))
    draws = spark.range(0, n * resamples).select(
        F.expr(f"id div {n}").alias("b"),
        _draw_index(seed, F.expr(f"id div {n}"), F.pmod(F.col("id"), F.lit(n)), n).alias("_i"),
    )
    # Draws meet their values before anything is summed up, so a task passes on one row for each replicate.
    reps = draws.join(broadcast_if_small(indexed.drop(key)), "_i").groupBy("b").agg(
        *(F.avg(f"v{k}").alias(f"m{k}") for k in range(len(metrics)))).select("b", by_metric("m")).where(F.col("m").isNotNull())
    # At most ``resamples`` replicate means per metric: a bounded per-metric sort.
    w = Window.partitionBy("metric").orderBy("m")
    ranked = reps.select("metric", "m", (F.row_number().over(w) - 1).alias("pos"),
                         F.count(F.lit(1)).over(Window.partitionBy("metric")).alias("bn"))
    lo_pos = F.floor(F.col("bn") * F.lit(alpha / 2))
    hi_pos = F.floor(F.col("bn") * F.lit(1 - alpha / 2))
    bounds = ranked.groupBy("metric").agg(
        F.max(F.when(F.col("pos") == lo_pos, F.col("m"))).alias("lo"),
        F.max(F.when(F.col("pos") == hi_pos, F.col("m"))).alias("hi"),
    )
    return stats.join(bounds, "metric", "left").select("metric", "n", "n_valid", "mean", "lo", "hi")


# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..12, from e^-1 / k!.
_POISSON1_CDF = []
_acc = 0.0
for _k in range(13):
    _acc += math.exp(-1.0) / math.factorial(_k)
    _POISSON1_CDF.append(_acc)


def poisson_weight(u):
    """Poisson(1) variate from a uniform u in [0, 1) by the inverse CDF."""
    expr = None
    for k, p in enumerate(_POISSON1_CDF):
        expr = F.when(u < F.lit(p), F.lit(k)) if expr is None else expr.when(u < F.lit(p), F.lit(k))
    return expr.otherwise(F.lit(len(_POISSON1_CDF)))


def poisson_bootstrap_ci(values: DataFrame, key: str, value: str, alpha: float = settings.ALPHA,
                         resamples: int = settings.RESAMPLES, seed: int = settings.SEED) -> DataFrame:
    """Exact n and mean with a Poisson-bootstrap interval of the mean of the non-NULL ``value`` column.

    Each row is expanded to ``resamples`` weighted copies (a per-row generator,
    not a join); weights come from a hash of (seed, replicate, key), so the
    result is the same for any partitioning.
    """
    v = values.where(F.col(value).isNotNull()).select(F.col(key).alias("k"), F.col(value).cast("double").alias("v"))
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean")).first()
    expanded = v.select("k", "v", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("b"))
    h = F.xxhash64(F.lit(seed), F.col("b"), F.col("k"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    weighted = expanded.withColumn("w", poisson_weight(u))
    reps = weighted.groupBy("b").agg(
        F.try_divide(F.sum(F.col("w") * F.col("v")), F.sum("w")).alias("m")).where(F.col("m").isNotNull())
    bounds = reps.agg(F.percentile("m", F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("q"))
    return bounds.select(
        F.lit(stats.n).cast("bigint").alias("n"), F.lit(stats.mean).cast("double").alias("mean"),
        F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
