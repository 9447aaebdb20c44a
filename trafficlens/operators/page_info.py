"""Stored page-metadata responses: parsing, flattening and the current page-info dimension.

Each stored response holds one JSON body with up to 50 page entries. Bodies
are parsed with a declared schema by Spark's JSON reader, so titles with
escapes decode to the same text as raw ones and nothing is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shape of a page-info response body; 'missing' is read as text so that any
# marker value ('true' or '') counts as present.
BODY_SCHEMA = (
    "struct<query:struct<pages:array<struct<pageid:bigint,ns:int,title:string,"
    "watchers:bigint,visitingwatchers:bigint,missing:string>>>>"
)

ENTRY_COLUMNS = ["response_id", "lang", "fetched_at", "page_id", "title", "watchers", "visitingwatchers", "missing"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``pages`` (NULL when the body is not valid JSON or lacks query.pages) and ``valid``.

    The JSON reader runs in permissive mode: an error object, a cut-off body or
    any other malformed text parses to NULL instead of failing the job.
    """
    parsed = F.from_json("body", BODY_SCHEMA)
    return responses.select(
        "response_id", "lang", "fetched_at", "body", parsed["query"]["pages"].alias("pages"),
    ).withColumn("valid", F.col("pages").isNotNull())


def invalid_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is an error object, cut off, or otherwise has no page list."""
    return parse_responses(responses).where(~F.col("valid")).select("response_id", "lang", "fetched_at", "body")


def flatten_page_info(responses: DataFrame) -> DataFrame:
    """One row per page entry of every valid response; counts NULL where the service hid them."""
    parsed = parse_responses(responses).where(F.col("valid"))
    return parsed.select("response_id", "lang", "fetched_at", F.explode("pages").alias("p")).select(
        "response_id", "lang", "fetched_at",
        F.col("p.pageid").alias("page_id"),
        F.col("p.title").alias("title"),
        F.col("p.watchers").alias("watchers"),
        F.col("p.visitingwatchers").alias("visitingwatchers"),
        F.col("p.missing").isNotNull().alias("missing"),
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Per (lang, page_id), the entry of the latest fetched_at, ties to the larger response_id.

    A max_by aggregate is associative, so merging batches in any order gives
    the same result, and partial aggregation bounds the work for hot pages.
    """
    return entries.groupBy("lang", "page_id").agg(
        F.max_by(
            F.struct("title", "watchers", "visitingwatchers", "missing", "fetched_at", "response_id"),
            F.struct("fetched_at", "response_id"),
        ).alias("e")
    ).select(
        "lang", "page_id",
        F.when(~F.col("e.missing"), F.col("e.title")).alias("title"),
        F.when(~F.col("e.missing"), F.col("e.watchers")).alias("watchers"),
        F.when(~F.col("e.missing"), F.col("e.visitingwatchers")).alias("visitingwatchers"),
        F.col("e.missing").alias("missing"),
        F.col("e.fetched_at").alias("fetched_at"),
        F.col("e.response_id").alias("response_id"),
    )


def upsert_page_info(current: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge new page entries into the stored dimension; an older entry never overwrites a newer one."""
    new = newest_entries(entries)
    if current is None:
        return new
    both = current.select(*new.columns).unionByName(new)
    return both.groupBy("lang", "page_id").agg(
        F.max_by(F.struct(*[c for c in new.columns if c not in ("lang", "page_id")]),
                 F.struct("fetched_at", "response_id")).alias("e")
    ).select("lang", "page_id", "e.*")
