"""Default parameters shared by the jobs.

Each value is only a default: every operator takes it as a keyword argument.
"""

# Language editions processed when none are named.
DEFAULT_LANGS = ("en",)

# A (day, platform, language, page) group is kept only with more requests than this.
DATA_THRESHOLD = 100

# A report row needs more platform views than this; thresholds below the floor are refused.
PRIVACY_THRESHOLD = 500
PRIVACY_FLOOR = 500

# Watcher counts under this value are hidden by the metadata service and shown as "< 30".
HIDDEN_WATCHERS_BELOW = 30

# Listing studies look this many days either side of the first listing day.
STUDY_DAYS = 14

# An identity revert may undo at most this many intermediate edits.
REVERT_RADIUS = 15

# Bootstrap settings: two-sided 99% interval, resamples, and the draw seed.
ALPHA = 0.01
RESAMPLES = 1000
SEED = 42

# Project family of the article wikis and the suffix of their hourly-table project key.
WIKI_FAMILY = "wikipedia"

# Restriction-change events are read for this wiki, from this (year, month) partition on.
CHANGES_WIKI = "enwiki"
CHANGES_SINCE = (2026, 3)


# A join side is broadcast only when it has at most this many rows (checked by counting);
# larger sides use a shuffle join, where adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 1_000_000

# A backfill writes so many days at a time; a stopped one resumes after its last full batch.
BACKFILL_DAYS = 31

# Passed as ``langs``, selects every language edition.
ALL_LANGS = "*"


def as_langs(langs):
    """Return a tuple of language codes; a bare string names one language; None gives the default."""
    if langs is None:
        return DEFAULT_LANGS
    if isinstance(langs, str):
        return (langs,)
    return tuple(langs)
