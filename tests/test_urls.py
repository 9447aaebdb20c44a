from pyspark.sql import functions as F

from trafficlens.functions.urls import classify_platform, referer_host, social_referer_hint


def _classify(spark, referers):
    df = spark.createDataFrame([(r,) for r in referers], "referer string")
    rows = df.select(
        "referer",
        social_referer_hint("referer").alias("hint"),
        referer_host("referer").alias("host"),
        classify_platform(referer_host("referer")).alias("platform"),
    ).collect()
    return {r.referer: (r.hint, r.host, r.platform) for r in rows}


def test_platform_rules_and_prefilter(spark):
    out = _classify(spark, [
        "https://lm.facebook.com/", "https://youtu.be/abc", "https://t.co/xyz", "https://www.tiktok.com/",
        "https://notreddit.com/", "https://t.co", "https://M.Facebook.com/", "https://www.youtu.be/x",
        "https://example.org/?q=reddit.com", "not a url tiktok", "https://qxnotreddit.com/",
        "HTTPS://WWW.REDDIT.COM/", "https://x-posts.example/twitter.com",
    ])
    assert out["https://lm.facebook.com/"] == (True, "lm.facebook.com", "Facebook")
    assert out["https://youtu.be/abc"][2] == "YouTube"
    assert out["https://t.co/xyz"][2] == "Twitter"
    assert out["https://www.tiktok.com/"][2] == "TikTok"
    assert out["https://notreddit.com/"][2] == "Reddit"
    assert out["https://qxnotreddit.com/"][2] == "Reddit"
    # A bare t.co fails the cheap text test even though the classifier would accept its host.
    assert out["https://t.co"] == (False, "t.co", "Twitter")
    # Matching is case-sensitive.
    assert out["https://M.Facebook.com/"] == (False, "M.Facebook.com", None)
    assert out["HTTPS://WWW.REDDIT.COM/"] == (False, "WWW.REDDIT.COM", None)
    assert out["https://www.youtu.be/x"] == (True, "www.youtu.be", None)
    assert out["https://example.org/?q=reddit.com"] == (True, "example.org", None)
    assert out["not a url tiktok"] == (True, None, None)
    assert out["https://x-posts.example/twitter.com"][2] is None


def test_host_extraction_never_fails(spark):
    out = _classify(spark, [
        "https://l.facebook.com/l.php?u=x", "android-app://com.example.reddit.companion/", "-",
        "https://t.co/abc extra", "https://user:pw@www.reddit.com:8080/r/x", "https:///nohost",
    ])
    assert out["https://l.facebook.com/l.php?u=x"][1] == "l.facebook.com"
    assert out["android-app://com.example.reddit.companion/"][1] == "com.example.reddit.companion"
    assert out["-"][1] is None
    assert out["https://t.co/abc extra"][1] is None
    assert out["https://user:pw@www.reddit.com:8080/r/x"][1] == "www.reddit.com"
    assert out["https:///nohost"][1] is None


def test_null_referer_is_dropped_by_prefilter(spark):
    df = spark.createDataFrame([(None,), ("https://t.co/a",)], "referer string")
    assert df.where(social_referer_hint(F.col("referer"))).count() == 1
