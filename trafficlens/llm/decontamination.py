"""Benchmark items that documents repeat.

A document is read through windows as long as an item. Windows with too few shingles of items
can't reach the similarity and are passed over. The others get a SimHash fingerprint, which is looked
up in an index of the items' fingerprints by blocks of bits: two fingerprints within the radius must be
very close in some block, so the index finds all of them. These pairs are then compared exactly, by the
similarity of their weighted word shingles. The radius follows from the similarity and is so wide that
it hardly ever parts a pair that reaches it. Items shorter than a shingle are found as they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.lookup import KeyIndex
from trafficlens.llm.simhash import hash_bits, pack_bits, words_of
from trafficlens.llm.words import WordValues, slices, text_udf

#: Items that are held by every task at a time; more are searched for in several scans.
ITEMS_AT_ONCE = 20_000
#: Windows whose fingerprints are worked out and compared at a time.
WINDOWS = 256
#: Standard deviations between the usual distance of fingerprints at the least similarity and the radius.
MARGIN = 5

_FOUND = "array<struct<item_id: long, similarity: double, distance: int, first_word: int, n_words: int>>"


def radius_for(similarity: float) -> int:
    """Bits within which the fingerprints of nearly all pairs of at least this similarity lie."""
    differs = acos(min(2 * similarity / (1 + similarity), 1)) / pi
    return min(64, ceil(64 * differs + MARGIN * sqrt(64 * differs * (1 - differs))))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` word hashes."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for j in range(size):
        total = (total + words[j:j + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)


def _similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags of shingles; a shingle weighs as often as it occurs."""
    return 0.0 if a.keys().isdisjoint(b) else (a & b).total() / (a | b).total()


class BlockIndex:
    """Finds the fingerprints within ``radius`` bits of others by their eight blocks of eight bits.

    Each block has a number of bits in which it may differ. These numbers are so large that fingerprints which
    differ in more bits in every block are further apart than the radius.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        values, blocks = np.arange(256, dtype=np.uint8), self._blocks(codes)
        # Together, one more bit in each block makes more bits than the radius.
        allowed = [(radius + 1 + k) // 8 - 1 for k in range(8)]
        self.near = np.stack([np.bitwise_count(values[:, None] ^ blocks[:, k]) <= bits for k, bits in enumerate(allowed)])

    @staticmethod
    def _blocks(codes: np.ndarray) -> np.ndarray:
        return codes.astype("<u8").view(np.uint8).reshape(-1, 8)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a given and an indexed fingerprint within the radius, with their distance."""
        maybe = np.zeros((len(codes), len(self.codes)), bool)
        for k, values in enumerate(self._blocks(codes).T):
            maybe |= self.near[k, values]
        given, own = np.nonzero(maybe)
        distance = np.bitwise_count(codes[given] ^ self.codes[own])
        close = distance <= self.radius
        return given[close], own[close], distance[close]


class _Items:
    """Benchmark items of one length: their shingles, and an index of their fingerprints."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray], radius: int):
        self.ids, self.shingles = ids, shingles
        self.bags = [Counter(s.tolist()) for s in shingles]
        self.index = BlockIndex(pack_bits(np.stack([2 * hash_bits(s).sum(0, dtype=int) > len(s) for s in shingles])), radius)


class _ShortItems:
    """Benchmark items of one length that is less than a shingle's, by the hash of all their words."""

    def __init__(self, size: int, ids: list[int], words: list[np.ndarray]):
        keys = np.concatenate([_shingles(w, size) for w in words]).view(np.int64)
        distinct, at = np.unique(keys, return_inverse=True)
        self.size, self.index, self.ids = size, KeyIndex(distinct), [[] for _ in distinct]
        for place, item_id in zip(at.tolist(), ids):
            self.ids[place].append(item_id)

    def search(self, words: np.ndarray, starts: np.ndarray, found: list[dict[int, dict]]) -> None:
        """Add the first place of each item in each text; texts lie one after the other in ``words``."""
        places = self.index.find(_shingles(words, self.size).view(np.int64))
        hits = np.flatnonzero(places >= 0)
        texts = np.searchsorted(starts, hits, "right") - 1
        for at, text in zip(hits.tolist(), texts.tolist()):
            if at + self.size <= starts[text + 1]:
                for item_id in self.ids[places[at]]:
                    found[text].setdefault(item_id, {"item_id": item_id, "similarity": 1.0, "distance": 0,
                                                     "first_word": int(at - starts[text]), "n_words": self.size})


class BenchmarkIndex:
    """Finds benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], shingle: int = 5, similarity: float = 0.8,
                 radius: int | None = None):
        self.shingle, self.similarity = shingle, similarity
        self.radius = radius_for(similarity) if radius is None else radius
        by_size: dict[int, list] = {}
        for item_id, text in items:
            words = _word_hashes(words_of(text.encode()))
            if len(words):
                by_size.setdefault(len(words), []).append((item_id, words))
        self.short = [_ShortItems(n, *zip(*group)) for n, group in sorted(by_size.items()) if n < shingle]
        self.sizes = {n: _Items([i for i, _ in group], [_shingles(w, shingle) for _, w in group], self.radius)
                      for n, group in by_size.items() if n >= shingle}
        known = [(s, n) for n, group in self.sizes.items() for s in np.unique(np.concatenate(group.shingles))]
        keys = np.array([k for k, _ in known], np.uint64).view(np.int64)
        distinct, at = np.unique(keys, return_inverse=True)
        self.index = KeyIndex(distinct)
        self.sizes_of = [[] for _ in distinct]
        for place, (_, n) in zip(at.tolist(), known):
            self.sizes_of[place].append(n)

    def search(self, shingles: np.ndarray, known: np.ndarray, n_words: int) -> dict[int, dict]:
        """The best window for each item in one text. ``known``: for each shingle its place in the index or -1."""
        best: dict[int, dict] = {}
        sizes = {n for place in set(known[known >= 0].tolist()) for n in self.sizes_of[place]}
        hits = np.concatenate([[0], np.cumsum(known >= 0)])
        for n in sizes:
            items, width = self.sizes[n], min(len(self.sizes[n].shingles[0]), len(shingles))
            # Shingles that a window and an item must share to reach the similarity.
            shared = self.similarity * (width + len(items.shingles[0])) / (1 + self.similarity)
            windows = np.flatnonzero(hits[width:] - hits[:-width] >= max(ceil(shared - 1e-9), 1))
            # Only neighbouring windows are looked at together, as their bits are summed up in one go.
            for run in np.split(windows, np.flatnonzero(np.diff(windows) > width) + 1):
                for at in range(0, len(run), WINDOWS):
                    part = run[at:at + WINDOWS]
                    bits = hash_bits(shingles[part[0]:part[-1] + width]).astype(np.int32)
                    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, 0, dtype=np.int32)])
                    here = part - part[0]
                    codes = pack_bits(2 * (sums[here + width] - sums[here]) > width)
                    bags = [Counter(shingles[start:start + width].tolist()) for start in part]
                    for code, item, distance in zip(*(x.tolist() for x in items.index.find(codes))):
                        start = int(part[code])
                        alike = _similarity(bags[code], items.bags[item])
                        item_id = items.ids[item]
                        if alike >= self.similarity and alike > best.get(item_id, {"similarity": 0})["similarity"]:
                            best[item_id] = {"item_id": item_id, "similarity": alike, "distance": distance,
                                             "first_word": start, "n_words": min(n, n_words)}
        return best

    def find(self, text: Column) -> Column:
        """The items in each text, with their best window; none for null and empty texts."""

        @text_udf(_FOUND)
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            values = WordValues(_word_hashes)
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("distance", pa.int32()),
                                       ("first_word", pa.int32()), ("n_words", pa.int32())]))
            for texts in batches:
                found = []
                for run in slices(texts.cast(pa.binary())):
                    found += self._find_in(*values([words_of(t or b"") for t in run]))
                yield pa.array(found, kind)

        return compute(text)

    def _find_in(self, words: np.ndarray, starts: np.ndarray) -> list[list[dict]]:
        shingles = _shingles(words, self.shingle)
        known = self.index.find(shingles.view(np.int64))
        first, end = starts[:-1], starts[1:] - self.shingle + 1
        hits = np.concatenate([[0], np.cumsum(known >= 0)])
        some = hits[np.clip(end, 0, len(known))] > hits[np.clip(first, 0, len(known))]
        found: list[dict[int, dict]] = [{} for _ in first]
        for k in np.flatnonzero(some & (end > first)).tolist():
            found[k] = self.search(shingles[first[k]:end[k]], known[first[k]:end[k]], int(starts[k + 1] - starts[k]))
        for items in self.short:
            items.search(words, starts, found)
        return [sorted(items.values(), key=lambda x: x["item_id"]) for items in found]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8,
                         radius: int | None = None) -> DataFrame:
    """Return ``doc_id`` and each benchmark item that the document's text has, with its best window.

    ``benchmark`` has ``item_id`` and ``text``. Columns of the result: ``doc_id``, ``item_id``, ``similarity``,
    ``distance`` of the fingerprints, and the window as ``first_word`` (from 0) and ``n_words``. Null and empty
    texts match nothing, on either side; items with equal texts are all reported; ties go to the first window.
    Without a ``radius``, that of ``radius_for`` the similarity is taken. Every ``ITEMS_AT_ONCE`` items cost one
    more scan of the documents.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    scans = max(1, ceil(items.count() / ITEMS_AT_ONCE))
    result = None
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == scan).collect()
        index = BenchmarkIndex([tuple(r) for r in part], shingle, similarity, radius)
        found = docs.select("doc_id", F.explode(index.find(F.col("text"))).alias("found")).select("doc_id", "found.*")
        result = found if result is None else result.union(found)
    return result
