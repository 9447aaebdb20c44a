"""Exact ranked search for texts by their words, with the no-random-access algorithm (NRA).

Every text becomes the places and counts of the words that questions use. Texts meet in blocks. In a block,
each word has a list of texts, the texts that it adds most to first. A question reads its words' lists from the
top, side by side. What has been read gives every text a lower bound of its score, and what may still come from
the unread ends gives an upper bound. Reading goes on until no other text can reach the best ones, and until
the scores of all that tie or lead are final.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlens.llm.words import Numbers, slices, small_batches, text_udf
from trafficlens.session import ensure_checkpoint_dir

#: Questions, and bytes of their texts, that are answered together; more take more passes over the texts.
QUESTIONS_AT_ONCE, BYTES_AT_ONCE = 5_000, 8_000_000
#: A block of texts ends beyond this number of texts or of list entries.
BLOCK_TEXTS, BLOCK_ENTRIES = 1 << 15, 1 << 22
#: Entries of each list that are read first; every further round reads four times as far.
FIRST_READ = 256

_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
_TERMS = bytes.maketrans(_OTHER + bytes(range(65, 91)), b" " * len(_OTHER) + bytes(range(97, 123)))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and all characters beyond ASCII, A-Z in lower case."""
    return text.translate(_TERMS).split()


@dataclass
class Scoring:
    """What the whole collection says about a term's weight and a text's length."""

    texts: int
    terms: int

    def weights(self, holding: np.ndarray) -> np.ndarray:
        """The weight of terms by the number of texts that hold them; rare ones weigh more."""
        return np.array([floor(1000 * log((2 * self.texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def scores(self, weight: np.ndarray, times: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What a term adds to a text of ``n_terms`` terms in which it occurs ``times`` times, in whole numbers."""
        length = 75 + 25 * n_terms * self.texts // max(self.terms, 1)
        return weight * (1_000_000_000 * times // (1000 * times + 12 * length))


def _counted(vocabulary: dict[bytes, int], text: Column) -> Column:
    """``n_terms`` of each text, and the numbers and counts of those in the vocabulary."""

    @text_udf("n_terms long, terms array<int>, times array<int>")
    def compute(texts: pa.Array) -> pa.Array:
        n_terms, terms, times, ends = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
        for run in slices(texts.cast(pa.binary())):
            for found in (terms_of(t or b"") for t in run):
                known = np.fromiter((vocabulary.get(w, -1) for w in found), np.int64, len(found))
                own, n = np.unique(known[known >= 0], return_counts=True)
                n_terms.append(len(found))
                terms.append(own)
                times.append(n)
                ends.append(ends[-1] + len(own))
        lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(v).astype(np.int32)))
                 for v in (terms, times))
        return pa.StructArray.from_arrays([pa.array(n_terms, pa.int64()), *lists], ["n_terms", "terms", "times"])

    return compute(text)


class ImpactLists:
    """For each term of a block the texts that have it, those first to whose score it adds most.

    ``term``, ``text`` and ``adds`` have one value for each pair of a term and a text. Texts are numbered from 0;
    a smaller number wins ties.
    """

    def __init__(self, n_texts: int, term: np.ndarray, text: np.ndarray, adds: np.ndarray):
        order = np.lexsort((-adds, term))
        self.n_texts, self.text, self.adds = n_texts, text[order], adds[order]
        terms, starts = np.unique(term[order], return_index=True)
        self.spans = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))

    def top(self, question: dict[int, int], k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best texts and their scores, best first, of those that score ``least`` or more.

        ``question`` has the number of times that each term counts.
        """
        lists = [(*self.spans[t], times) for t, times in question.items() if t in self.spans]
        lower, maybe = np.zeros(self.n_texts, np.int64), np.arange(self.n_texts)
        done, depth = 0, FIRST_READ
        while True:
            upper, unread = np.zeros(self.n_texts, np.int64), []
            for start, end, times in lists:
                here, stop = start + done, min(start + depth, end)
                lower[self.text[here:stop]] += self.adds[here:stop] * times
                if stop < end:
                    # What this list can still add to a text that wasn't seen in it.
                    upper += self.adds[stop] * times
                    upper[self.text[start:stop]] -= self.adds[stop] * times
                    unread.append((start, end, times))
            upper, lists = (upper + lower)[maybe], unread
            if len(maybe) > k:
                least = max(least, int(np.partition(lower[maybe], -k)[-k]))
            reach = upper >= least
            maybe, upper = maybe[reach], upper[reach]
            if (upper == lower[maybe]).all():
                best = maybe[np.lexsort((maybe, -lower[maybe]))[:k]]
                return best, lower[best]
            done, depth = depth, 4 * depth


def _search(questions: dict[int, dict[int, int]], weights: np.ndarray, scoring: Scoring, k: int):
    """A function for ``mapInArrow`` that gives the best texts of a task for each question."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, texts, entries = [], 0, 0
        for batch in batches:
            held.append(batch)
            texts, entries = texts + batch.num_rows, entries + len(batch["terms"].flatten())
            if texts >= BLOCK_TEXTS or entries >= BLOCK_ENTRIES:
                yield pa.Table.from_batches(held)
                held, texts, entries = [], 0, 0
        if texts:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in questions}
        for block in blocks(batches):
            block = block.sort_by("doc_id").combine_chunks()
            ids, terms = block["doc_id"].to_numpy(), block["terms"].combine_chunks()
            text = pa.compute.list_parent_indices(terms).to_numpy().astype(np.int64)
            term, times = (pa.compute.list_flatten(block[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
            lists = ImpactLists(len(ids), term, text, scoring.scores(weights[term], times, block["n_terms"].to_numpy()[text]))
            for question, own in questions.items():
                known, scores = best[question]
                found, more = lists.top(own, k, int(scores[-1]) if len(known) == k else 1)
                known, scores = np.append(known, ids[found]), np.append(scores, more)
                order = np.lexsort((known, -scores))[:k]
                best[question] = known[order], scores[order]
        for question, (known, scores) in best.items():
            if len(known):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(known), question)), pa.array(known), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    return search


def _search_some(docs: DataFrame, asked: dict[int, Counter], k: int) -> DataFrame:
    """Answer questions, given by their terms, in one pass over the texts."""
    numbers = Numbers()
    questions = {item: {numbers[t]: n for t, n in terms.items()} for item, terms in asked.items()}
    found = _counted(dict(numbers), F.col("text"))
    counted = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), found.alias("found"))
               .select("doc_id", "found.*").where("n_terms > 0").checkpoint())
    size = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    scoring = Scoring(*size)
    search = _search(questions, scoring.weights(holding), scoring, k)
    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def search_texts(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` texts of ``docs`` that score highest for each of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns aren't read. A text scores
    for each term that it shares with an item, more for rare terms, more if it repeats them and less if it is long.
    Texts that share none aren't returned. Equal scores go to the smaller ``doc_id``. Null, empty and blank texts have no
    terms: they find nothing and are never found, nor do they count in the statistics. Rows without an id are left out.
    Several texts of one item are one question with all their terms; exact copies of its rows count once.

    Items are held by every task, ``QUESTIONS_AT_ONCE`` or ``BYTES_AT_ONCE`` at a time; more take further passes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    small_batches(docs.sparkSession)
    items = (items.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct())
    rows, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, ceil(rows / QUESTIONS_AT_ONCE), ceil(size / BYTES_AT_ONCE))
    result = None
    for part in range(passes):
        asked: defaultdict[int, Counter] = defaultdict(Counter)
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toLocalIterator():
            asked[item].update(terms_of(bytes(text)))
        found = _search_some(docs, asked, k)
        result = found if result is None else result.union(found)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
