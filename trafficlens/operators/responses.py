"""Stored revision-history responses: flattening paginated JSON bodies into revision rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shape of a revision-history response body.
REVISION_BODY_SCHEMA = (
    "struct<query:struct<pages:array<struct<pageid:bigint,"
    "revisions:array<struct<revid:bigint,timestamp:string,sha1:string>>>>>,"
    "continue:map<string,string>>"
)


def iso_instant_ntz(text):
    """ISO-8601 UTC text ('...Z', optional fractions) as a timestamp without time zone."""
    return F.to_timestamp_ntz(F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " "))


def flatten_revisions(responses: DataFrame, body: str = "body") -> DataFrame:
    """One row per distinct (page_id, revid) in the responses; a page without revisions gives no row.

    Pages split over several responses (paginated with 'continue') are simply
    unioned; repeated revisions across pages of responses are removed.
    """
    parsed = responses.select(F.from_json(F.col(body), REVISION_BODY_SCHEMA).alias("j"))
    pages = parsed.select(F.explode("j.query.pages").alias("p"))
    revs = pages.select(F.col("p.pageid").alias("page_id"), F.explode("p.revisions").alias("r"))
    return revs.select(
        "page_id", F.col("r.revid").alias("revid"), iso_instant_ntz(F.col("r.timestamp")).alias("ts"),
        F.col("r.sha1").alias("sha1"),
    ).dropDuplicates(["page_id", "revid"])
