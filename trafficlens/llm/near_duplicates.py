"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Documents link if their fingerprints differ in few bits, and linked documents form a group.
Equal fingerprints are joined first. The rest is dealt out by parts of the fingerprint: of
``bands`` parts, two fingerprints within ``radius`` bits agree in at least ``bands - radius``,
so every link shows in a bucket of fingerprints that agree in one choice of that many parts.
Within a bucket, a hierarchical index in Gray order finds the links. Buckets above
``bucket_rows`` are cut into chunks and searched for each pair of chunks, so that no task
holds a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.gray_index import close_pairs, join_labels
from trafficlens.llm.simhash import fingerprint_hex, simhash
from trafficlens.session import ensure_checkpoint_dir

BITS = 64
#: What names a bucket, and the two of its chunks that meet.
KEY = ["band", "bucket", "i", "j"]
#: Rows that a task searches at a time.
ROWS_AT_ONCE = 1 << 17


def _bucket_masks(bands: int, radius: int) -> list[int]:
    """Masks of the parts in which two close fingerprints may agree, as signed longs."""
    cuts = [BITS * i // bands for i in range(bands + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = (sum(chosen) for chosen in combinations(parts, bands - radius))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _in_buckets(codes: DataFrame, bands: int, radius: int, bucket_rows: int) -> DataFrame:
    """Each code with every bucket it shares with others: ``band``, ``bucket`` and the chunks ``i`` and ``j``."""
    masks = _bucket_masks(bands, radius)
    keys = F.explode(F.array(*(F.struct(F.lit(n).alias("band"), F.col("code").bitwiseAND(F.lit(m)).alias("bucket"))
                               for n, m in enumerate(masks))))
    dealt = codes.select("node", "code", keys.alias("key")).select("node", "code", "key.*")
    shared = (dealt.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", "bucket", F.ceil(F.col("n") / bucket_rows).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("code"), F.col("chunks")).cast("int")
    others = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("own")))
    return (dealt.join(shared, ["band", "bucket"]).withColumn("own", own).withColumn("other", F.explode(others))
            .select("node", "code", "band", "bucket", F.least("own", "other").alias("i"),
                    F.greatest("own", "other").alias("j")))


def _bucket_of_each(rows: pa.Table) -> np.ndarray:
    """A number for the bucket of each row; the rows of a bucket lie together."""
    new = np.zeros(rows.num_rows, bool)
    for part in (rows[c].to_numpy() for c in KEY):
        new[1:] |= part[1:] != part[:-1]
    return np.cumsum(new)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of whole buckets, of ``ROWS_AT_ONCE`` or hardly more."""
    held = None
    for batch in batches:
        held = pa.concat_tables([pa.Table.from_batches([batch]), *([held] if held else [])][::-1])
        if held.num_rows >= ROWS_AT_ONCE:
            buckets = _bucket_of_each(held)
            last = int(np.searchsorted(buckets, buckets[-1]))
            if last:
                yield held.slice(0, last)
                held = held.slice(last)
    if held and held.num_rows:
        yield held


def _links(radius: int):
    """A function for ``mapInArrow`` that gives, of the sorted rows of whole buckets, edges that connect what is linked."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            node, code = rows["node"].to_numpy(), rows["code"].to_numpy()
            labels = np.arange(len(node))
            for left, right in close_pairs(code.view(np.uint64), _bucket_of_each(rows), radius):
                labels = join_labels(labels, left, right)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[labels[linked]])], ["u", "v"])

    return search


def link_fingerprints(codes: DataFrame, radius: int = 4, bands: int = 6, bucket_rows: int = 4096) -> DataFrame:
    """Edges ``u``, ``v`` between rows of ``codes`` (``node``, ``code``) that connect all codes within ``radius`` bits.

    Codes must be distinct. The edges span the same components as all links, but there are at most as
    many as rows in the buckets. More bands make smaller buckets and more of them.
    """
    buckets = _in_buckets(codes, bands, radius, bucket_rows).repartition(*KEY).sortWithinPartitions(*KEY)
    return buckets.mapInArrow(_links(radius), "u long, v long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str | Column = "text", shingle: int = 4,
                          radius: int = 4) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that can be reached over links between documents whose
    fingerprints differ in ``radius`` bits or fewer. Null and empty texts and those without a word have
    fingerprint zero and link like any other; repeated texts share a group; no documents give no rows.
    Ids are unique longs. Other columns of ``docs`` aren't read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text) if isinstance(text, str) else text
    codes = docs.select(F.col(doc_id).alias("id"), simhash(text, shingle).alias("code")).checkpoint()
    distinct = codes.groupBy("code").agg(F.min("id").alias("node"))
    components = connected_components(link_fingerprints(distinct, radius))
    groups = distinct.join(components, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id"))
    return codes.join(groups, "code").select(
        F.col("id").alias(doc_id), fingerprint_hex(F.col("code")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                           radius: int = 4) -> DataFrame:
    """The documents without near duplicates of one with a smaller id; columns stay as they are."""
    groups = near_duplicate_groups(docs, doc_id, text, shingle, radius)
    extra = groups.where(F.col(doc_id) != F.col("component_id")).select(doc_id)
    return docs.join(extra, doc_id, "left_anti")
