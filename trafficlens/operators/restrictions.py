"""Page-restriction operators: dump parsing, snapshots, change events and state replay.

A restriction state is a set of (type, level) entries per page. Instead of an
ordered fold per page, states are computed with aggregates: every snapshot
tuple and every change entry becomes a row (page, type, level, order), and the
state is, per type, the level of the greatest order. Snapshot rows order before
all changes; changes order by event instant, then event id. A change can set a
level (including the empty level) but never removes a type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import settings
from trafficlens.functions.dates import event_day, event_instant
from trafficlens.functions.state import canonical_entries

# Lines of a restriction-table SQL dump that carry data start with this text.
INSERT_PREFIX = "INSERT INTO `page_restrictions` VALUES "

# One parenthesised tuple; quoted fields may hold parentheses, commas and backslash escapes.
TUPLE_PATTERN = r"\(((?:[^()']++|'(?:[^'\\]++|\\.)*+')*+)\)"

TUPLE_SCHEMA = (
    "pr_page bigint, pr_type string, pr_level string, pr_cascade int, pr_user bigint, "
    "pr_expiry string, pr_id bigint"
)
# One field of a tuple: quoted text, or anything up to the next comma.
FIELD_PATTERN = r"('(?:[^'\\]++|\\.)*+'|[^,']++)"

# What a backslash and a letter stand for in the dump's quoted text; before any other character the backslash just goes.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

EMPTY_STATE = "array<struct<key:string,value:string>>"


def scan_restriction_dump(lines: DataFrame) -> DataFrame:
    """One row per restriction tuple of the dump's INSERT lines, with its line id and 1-based position.

    The text is parsed as data by quote-aware patterns; nothing is evaluated. NULL without quotes is
    NULL, in quotes it is text. Lines are independent, so the parse is spread over all tasks.
    """
    data = lines.where(F.col("line").startswith(INSERT_PREFIX))
    body = F.substring(F.col("line"), len(INSERT_PREFIX) + 1, 1 << 30)
    tuples = data.select(
        "dump_date", "line_id",
        F.posexplode(F.regexp_extract_all(body, F.lit(TUPLE_PATTERN), 1)).alias("pos0", "tup"))
    raw = tuples.withColumn("raw", F.regexp_extract_all("tup", F.lit(FIELD_PATTERN), 1))
    fields = (field.split(" ") for field in TUPLE_SCHEMA.split(", "))
    return raw.select("dump_date", "line_id", (F.col("pos0") + 1).cast("int").alias("pos"),
                      *(_field_value(F.get("raw", F.lit(i))).try_cast(kind).alias(name)
                        for i, (name, kind) in enumerate(fields)))


def _field_value(raw: Column) -> Column:
    """A dump field as text: without its quotes, escapes resolved; NULL for an unquoted NULL."""
    inner = F.substring(raw, 2, F.length(raw) - 2)
    # Doubled backslashes are set aside first, so that what follows them isn't taken for an escape.
    text = F.replace(inner, F.lit("\\\\"), F.lit("\x01"))
    for letter, char in ESCAPES.items():
        text = F.replace(text, F.lit("\\" + letter), F.lit(char))
    text = F.replace(F.replace(text, F.lit("\\"), F.lit("")), F.lit("\x01"), F.lit("\\"))
    return F.when(raw.startswith("'"), F.when(inner.contains("\\"), text).otherwise(inner)).when(
        F.upper(F.trim(raw)) != "NULL", F.trim(raw))


def listed_dates(listed: DataFrame) -> DataFrame:
    """Distinct listed pages with their first listing date as given ('yyyy_MM_dd')."""
    return listed.select("pageid", "first_date").dropDuplicates(["pageid"])


def restrict_to_cohort(tuples: DataFrame, listed: DataFrame) -> DataFrame:
    """Dump tuples of listed pages (a semi-join: each tuple once)."""
    keys = listed.select(F.col("pageid").alias("pr_page"))
    return tuples.join(keys, "pr_page", "left_semi").select(
        "dump_date", "line_id", "pos", "pr_page", "pr_type", "pr_level", "pr_expiry")


def is_unexpired(expiry: Column, day: Column) -> Column:
    """Whether a restriction still held on ``day`` ('yyyyMMdd'); NULL, 'infinity' and zero never expire."""
    never = expiry.isNull() | (expiry == "infinity") | F.coalesce(expiry.try_cast("bigint") == 0, F.lit(False))
    return never | (expiry >= day)


def unexpired_restrictions(tuples: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed pages' tuples that had not expired before the page's first listing day.

    Expiry is compared as text with the listing day written 'yyyyMMdd', so an
    expiry during the listing day is kept; NULL, 'infinity' and zero never expire.
    """
    pages = listed_dates(listed).select(F.col("pageid").alias("pr_page"), "first_date")
    keep = is_unexpired(F.col("pr_expiry"), F.regexp_replace("first_date", "_", ""))
    return tuples.join(pages, "pr_page").where(keep).select(
        "dump_date", "line_id", "pos", "pr_page", "pr_type", "pr_level", "pr_expiry", "first_date")


def last_levels(tuples: DataFrame) -> DataFrame:
    """Per (dump, page, type), the level of the last tuple in file order (line_id, pos)."""
    return tuples.groupBy("dump_date", "pr_page", "pr_type").agg(
        F.max_by("pr_level", F.struct("line_id", "pos")).alias("pr_level"))


def _entries_agg(type_col: str, level_col: str):
    return F.array_sort(F.collect_list(F.struct(F.col(type_col).alias("key"), F.col(level_col).alias("value"))))


def snapshot_state(tuples: DataFrame) -> DataFrame:
    """One canonical state per (dump, page): 'type=level' entries sorted by type, joined by ','."""
    per_page = last_levels(tuples).groupBy("dump_date", "pr_page").agg(
        _entries_agg("pr_type", "pr_level").alias("entries"))
    return per_page.select(
        "dump_date", F.col("pr_page").alias("page_id"),
        canonical_entries("entries").alias("state"), F.size("entries").alias("n_types"))


def snapshot_maps(tuples: DataFrame) -> DataFrame:
    """Per (dump, page), the state as a map from type to level."""
    return last_levels(tuples).groupBy("dump_date", "pr_page").agg(
        F.map_from_entries(_entries_agg("pr_type", "pr_level")).alias("state"))


def level_counts(tuples: DataFrame) -> DataFrame:
    """Pages per (dump, type, level), each page counted with the last level of each type."""
    return last_levels(tuples).groupBy("dump_date", "pr_type", "pr_level").agg(
        F.countDistinct("pr_page").alias("n"))


def scan_changes(changes: DataFrame, wiki: str = settings.CHANGES_WIKI,
                 since: tuple[int, int] = settings.CHANGES_SINCE) -> DataFrame:
    """One wiki's change events from arrival partition (year, month) ``since`` on."""
    y, m = since
    part = (F.col("year") > y) | ((F.col("year") == y) & (F.col("month") >= m))
    return changes.where((F.col("database") == wiki) & part).select(
        "page_id", F.col("meta_dt").alias("log_timestamp"), F.col("meta_id").alias("event_id"),
        "page_restrictions")


def changes_with_cohort(scanned: DataFrame, listed: DataFrame) -> DataFrame:
    """Change events with the first listing date of their page (NULL when not listed); no event is dropped."""
    pages = listed_dates(listed).select(F.col("pageid").alias("page_id"), "first_date")
    return scanned.join(pages, "page_id", "left").select(
        "page_id", "log_timestamp", "event_id", "page_restrictions", "first_date")


def ordered_changes(scanned: DataFrame, n: int = 100000) -> DataFrame:
    """The first ``n`` events by page, event time text and event id, numbered 1..n.

    Planned as a top-k (each task keeps its best n rows); the numbering then
    runs over at most n rows.
    """
    order = [F.col("page_id"), F.col("log_timestamp"), F.col("event_id")]
    top = scanned.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pos"), *scanned.columns)


def change_entries(scanned: DataFrame) -> DataFrame:
    """One row per (event, type) of the distinct events: level, event instant, event day and id."""
    events = scanned.dropDuplicates(["event_id"])
    entries = events.select(
        "page_id", "event_id", "log_timestamp",
        event_instant("log_timestamp").alias("at"),
        event_day("log_timestamp").alias("day"),
        F.explode(F.from_json("page_restrictions", "map<string,string>")).alias("type", "level"))
    return entries


def replay_states(pages: DataFrame, snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """State of each listed page on its first listing day and after all changes.

    ``pages`` has (pageid, first_date as date); ``snapshot`` has (pr_page,
    pr_type, pr_level) of the start dump; ``entries`` comes from
    :func:`change_entries`. Changes dated on or before the first listing day
    count toward the first state; every change counts toward the second. Both
    states start from the same snapshot and are computed independently.
    Returns (pageid, first_date, at_start, after_post) with entry arrays (NULL when empty).
    """
    p = pages.select("pageid", "first_date")
    snap = snapshot.join(p, snapshot.pr_page == p.pageid).select(
        "pageid", F.col("pr_type").alias("type"), F.col("pr_level").alias("level"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("at"),
                 F.lit(None).cast("string").alias("event_id")).alias("ord"),
        F.lit(True).alias("at_start_ok"))
    ch = entries.join(p, entries.page_id == p.pageid).select(
        "pageid", "type", "level",
        F.struct(F.lit(1).alias("src"), F.col("at"), F.col("event_id")).alias("ord"),
        F.coalesce(F.col("day") <= F.col("first_date"), F.lit(False)).alias("at_start_ok"))
    per_type = snap.unionByName(ch).groupBy("pageid", "type").agg(
        F.max(F.when(F.col("at_start_ok"), F.struct("ord", "level"))).alias("s"),
        F.max(F.struct("ord", "level")).alias("a"))
    per_page = per_type.groupBy("pageid").agg(
        F.array_sort(F.collect_list(F.when(F.col("s").isNotNull(),
                                           F.struct(F.col("type").alias("key"), F.col("s.level").alias("value")))))
        .alias("at_start"),
        F.array_sort(F.collect_list(F.struct(F.col("type").alias("key"), F.col("a.level").alias("value"))))
        .alias("after_post"))
    out = p.join(per_page, "pageid", "left")
    return out.select("pageid", "first_date", _nonempty("at_start").alias("at_start"),
                      _nonempty("after_post").alias("after_post"))


def _nonempty(c: str):
    return F.when(F.size(F.col(c)) > 0, F.col(c))


def state_diff(states: DataFrame) -> DataFrame:
    """Entries added and removed between the two states (NULL counts as empty); sorted arrays."""
    empty = F.array().cast(EMPTY_STATE)
    before = F.coalesce(F.col("at_start"), empty)
    after = F.coalesce(F.col("after_post"), empty)
    return states.select(
        "*",
        F.array_sort(F.array_except(after, before)).alias("added"),
        F.array_sort(F.array_except(before, after)).alias("removed"))


def direction(at_start, after_post):
    """'increased', 'decreased' or 'same' by number of entries (NULL counts as 0)."""
    a = F.coalesce(F.size(at_start), F.lit(0))
    b = F.coalesce(F.size(after_post), F.lit(0))
    return F.when(b > a, "increased").when(b < a, "decreased").otherwise("same")


def ordered_change_entries(entries: DataFrame) -> DataFrame:
    """Change entries as stored-state rows (page_id, type, level, ord), ordered after any snapshot row."""
    return entries.select(
        "page_id", "type", "level",
        F.struct(F.lit(1).alias("src"), F.col("at"), F.col("event_id")).alias("ord"))


def seed_state(snapshot_tuples: DataFrame) -> DataFrame:
    """A stored (page_id, type, level, ord) state from one dump's tuples, ordered before any change."""
    return last_levels(snapshot_tuples).select(
        F.col("pr_page").alias("page_id"), F.col("pr_type").alias("type"), F.col("pr_level").alias("level"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("at"),
                 F.lit(None).cast("string").alias("event_id")).alias("ord"))


def canonical_by_page(stored: DataFrame) -> DataFrame:
    """Canonical state text per page of a stored (page_id, type, level) state."""
    return stored.groupBy("page_id").agg(_entries_agg("type", "level").alias("e")).select(
        "page_id", canonical_entries("e").alias("state"))
