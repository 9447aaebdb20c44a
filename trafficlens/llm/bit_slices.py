"""Exact search for the highest inner products with a bit-sliced index.

Every attribute of the indexed rows is held as bitmaps, one for each binary digit, with a bit
for each row. A query's scores for all rows at once come from adding up the attributes' bitmaps
by bitwise operations; where the query is negative, the attribute's complement is added. The
highest rows are then picked from the scores' most significant bitmap downward.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows and queries that meet in one task. Each row is sent once for every block of queries, so these are large.
ROWS, QUERIES = 1 << 14, 2048
LARGEST = (1 << 63) - 1


class BitSlicedIndex:
    """``values`` has an integer row for each item; rows that come first win ties."""

    def __init__(self, values: np.ndarray):
        self.n, size = values.shape
        self.values, self.least = values, int(values.min(initial=0))
        digits = max(1, int(values.max(initial=0) - self.least).bit_length())
        self.largest = max(abs(self.least), abs(int(values.max(initial=0))))
        above = values.T.astype(np.uint64) - np.array(self.least).astype(np.uint64)  # right beyond a long, too
        places = above[:, None, :] >> np.arange(digits, dtype=np.uint64)[None, :, None] & np.uint64(1)
        padded = np.zeros((size, digits, -(-self.n // 64) * 64), np.uint8)
        padded[:, :, :self.n] = places
        slices = np.packbits(padded, axis=2, bitorder="little").view(np.uint64)
        self.slices = np.concatenate([slices, ~slices])
        self.all = self._bitmap(np.arange(self.n))

    def _bitmap(self, rows: np.ndarray) -> np.ndarray:
        bits = np.zeros(-(-self.n // 64) * 64, np.uint8)
        bits[rows] = 1
        return np.packbits(bits, bitorder="little").view(np.uint64)

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of all rows' scores, lowest first, up to a constant that is the same for all rows."""
        size, digits = len(query), self.slices.shape[1]
        source = np.arange(size) + size * (query < 0)
        columns: dict[int, list[np.ndarray]] = {}
        for bit in range(int(np.abs(query).max(initial=0)).bit_length()):
            used = self.slices[source[np.abs(query) >> bit & 1 == 1]]
            for digit in range(digits):
                columns.setdefault(bit + digit, []).append(used[:, digit])
        out, place = [], 0
        while place in columns or (columns and place < max(columns)):
            maps = np.concatenate(columns.pop(place, [np.zeros((1, len(self.all)), np.uint64)]))
            while len(maps) > 1:
                if len(maps) == 2:
                    maps = np.concatenate([maps, np.zeros_like(maps[:1])])
                third = len(maps) // 3
                a, b, c = maps[:third], maps[third:2 * third], maps[2 * third:3 * third]
                differ = a ^ b
                columns.setdefault(place + 1, []).append((a & b) | (differ & c))
                maps = np.concatenate([differ ^ c, maps[3 * third:]])
            out.append(maps[0] if len(maps) else np.zeros_like(self.all))
            place += 1
        return out

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows, without one of them if asked, and their scores; best first, ties in row order."""
        maybe = self.all if without is None else self.all & ~self._bitmap(np.array([without]))
        sure = np.zeros_like(maybe)
        for ones in reversed(self.score_slices(query)):
            better = sure | (maybe & ones)
            count = int(np.bitwise_count(better).sum())
            if count > k:
                maybe = maybe & ones
            else:
                sure, maybe = better, maybe & ~ones
                if count == k:
                    maybe = np.zeros_like(maybe)
                    break
        rows, tied = (np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (sure, maybe))
        rows = np.concatenate([rows, tied[:k - len(rows)]])
        chosen = self.values[rows]
        if self.largest * int(np.abs(query).max(initial=0)) * len(query) > LARGEST:
            exact = chosen.astype(object) @ query.astype(object)
            order = np.array(sorted(range(len(rows)), key=lambda k: (-exact[k], rows[k])), np.int64)
            return rows[order], np.array([max(-LARGEST, min(exact[k], LARGEST)) for k in order], np.int64)
        scores = chosen @ query
        order = np.lexsort((rows, -scores))
        return rows[order], scores[order]


def _search(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not rows.num_rows or not queries.num_rows:
            return kind.empty_table()
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors, asked = (pa.compute.list_flatten(t["vector"]).to_numpy().astype(np.int64).reshape(t.num_rows, -1)
                          for t in (rows, queries))
        index, found = BitSlicedIndex(vectors), []
        for query_id, query in zip(queries["vec_id"].to_numpy(), asked):
            own = int(np.searchsorted(ids, query_id))
            best, scores = index.top(query, k, own if own < len(ids) and ids[own] == query_id else None)
            found.append((np.full(len(best), query_id), ids[best], scores))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=kind)

    return search


def _one_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _each_of(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` rows with the highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have a unique long ``vec_id`` and ``vector``, an array of integers without nulls. A query isn't compared
    with the row of its own id, nor with vectors of another length. Ties go to the smaller ``vec_id``. Blocks of rows meet
    blocks of queries, each pair in a task of its own. A score beyond what a long can hold is given as the largest or
    smallest one, and such scores tie.
    """
    rows, queries = (t.where("vec_id is not null and vector is not null and size(vector) > 0").select(
        "vec_id", F.size("vector").alias("size"), "vector") for t in (rows, queries))
    row_blocks, query_blocks = max(1, ceil(rows.count() / ROWS)), max(1, ceil(queries.count() / QUERIES))
    left = rows.withColumn("i", _one_of(row_blocks)).withColumn("j", _each_of(query_blocks))
    right = queries.withColumn("i", _each_of(row_blocks)).withColumn("j", _one_of(query_blocks))
    found = left.groupBy("size", "i", "j").cogroup(right.groupBy("size", "i", "j")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
