"""Column functions that find the social platform behind a referring URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that any social-platform referer contains; a cheap, case-sensitive
# test applied before URL parsing. 't.co/' keeps its slash, so a bare 'https://t.co'
# does not pass.
SOCIAL_MARKERS = ("reddit.com", "tiktok", "facebook.com", "t.co/", "twitter.com", "youtu")

# Ordered platform rules: (platform, host suffixes, exact hosts). The first rule
# that matches wins; suffixes need no dot boundary and matching is case-sensitive.
PLATFORM_RULES = (
    ("Facebook", ("facebook.com",), ()),
    ("YouTube", ("youtube.com",), ("youtu.be",)),
    ("Reddit", ("reddit.com",), ()),
    ("Twitter", ("twitter.com",), ("t.co",)),
    ("TikTok", ("tiktok.com",), ()),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def social_referer_hint(referer) -> Column:
    """True when the referer contains one of the social markers (NULL for a NULL referer)."""
    referer = _col(referer)
    cond = None
    for marker in SOCIAL_MARKERS:
        one = referer.contains(marker)
        cond = one if cond is None else cond | one
    return cond


def referer_host(referer) -> Column:
    """Host of an absolute URL, case kept, without port or user part; NULL when it has no scheme or does not parse."""
    referer = _col(referer)
    return F.when(referer.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.try_parse_url(referer, F.lit("HOST")))


def classify_platform(host, rules=PLATFORM_RULES) -> Column:
    """Platform name of a referring host by the ordered rules, or NULL."""
    host = _col(host)
    expr = None
    for platform, suffixes, exact in rules:
        cond = None
        for s in suffixes:
            one = host.endswith(s)
            cond = one if cond is None else cond | one
        for e in exact:
            one = host == e
            cond = one if cond is None else cond | one
        expr = F.when(cond, platform) if expr is None else expr.when(cond, platform)
    return expr


def project_key(lang, family: str = "wikipedia") -> Column:
    """Project key of a language edition in the hourly table, e.g. 'en' -> 'en.wikipedia'."""
    return F.concat(_col(lang), F.lit("." + family))
