import random

from trafficlens.functions.text import fixed_decimals


def test_three_decimals_round_like_printf(spark):
    rng = random.Random(1)
    values = [1.3125, 0.0625, 0.0055, 2.0005, 0.1875, 90.5859375, 78.765625, 104.21875, 0.0, -0.0001, -2.5625,
              1e-9, 12345.6785, 3.0, 0.9995, 1.0005]
    values += [rng.uniform(-1000, 1000) for _ in range(300)]
    values += [rng.randint(0, 20000) / 16 for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed_decimals("x", 3)).collect()]
    assert got == ["%.3f" % v for v in values]
    assert spark.createDataFrame([(None,)], "x double").select(fixed_decimals("x")).first()[0] is None
