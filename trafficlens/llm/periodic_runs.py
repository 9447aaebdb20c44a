"""Stretches of a text where the same words come around again and again.

A run is a longest possible stretch of words with period ``q``: words ``q`` apart are equal. Words are
read one by one. A word's earlier occurrences lengthen the matches on their diagonals, one diagonal for
each distance. When a diagonal that is long enough ends, its run is emitted.

Distances from ``s`` to ``2 s``, for each power of two ``s``, are followed at every ``s``-th word only. A run
repeats its period several times, so its diagonal still has several of these words, and a text of ``n`` words
has no more than ``n log n`` matches, whatever it says. Diagonals that had all these matches are then
compared word by word.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column

from trafficlens.llm.words import slices, text_udf

#: A run has this many words at least, and this many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Diagonals:
    """Runs of one sequence of words, found as its words are added in order."""

    def __init__(self, words: list, least_words: int, least_repeats: int):
        self.words, self.least_words, self.least_repeats = words, least_words, least_repeats
        #: The period of each run by its start and end.
        self.runs: dict[tuple[int, int], int] = {}
        self.latest: dict[int, tuple[int, int]] = {}

    def find(self) -> list[tuple[int, int, int]]:
        places: defaultdict = defaultdict(list)
        levels: list[dict[int, int]] = [{} for _ in range((len(self.words) // self.least_repeats).bit_length())]
        for i, word in enumerate(self.words):
            before = places[word]
            for level, active in enumerate(levels):
                step = 1 << level
                if i & (step - 1):
                    break
                found = {}
                if before and before[0] <= i - step and before[-1] > i - 2 * step:
                    for j in before[bisect_right(before, i - 2 * step):bisect_right(before, i - step)]:
                        found[i - j] = active.pop(i - j, 0) + 1
                if active:
                    self._end(active, i - step, step)
                levels[level] = found
            before.append(i)
        for level, active in enumerate(levels):
            self._end(active, (len(self.words) - 1) >> level << level, 1 << level)
        return sorted((start, end - start, period) for (start, end), period in self.runs.items())

    def _end(self, active: dict[int, int], last: int, step: int) -> None:
        """Emit the runs of diagonals whose last match was at the word ``last``."""
        for lag, count in active.items():
            if count >= (self.least_repeats - 1) * lag // step:
                at = last - (count - 1) * step
                while at <= last:
                    end = self._known(at, lag) or self._emit(at, lag)
                    at += (max(end - at - 1, 0) // step + 1) * step

    def _known(self, at: int, lag: int) -> int:
        """The end of a run that has this distance as a multiple of its period and holds both words; else 0."""
        for period, (start, end) in self.latest.items():
            if start <= at - lag and at < end and lag % period == 0:
                return end
        return 0

    def _emit(self, at: int, lag: int) -> int:
        """Follow the diagonal both ways from a match, keep it if it is a run, and return where it ends."""
        words, start, end = self.words, at - lag, at + 1
        while start and words[start - 1] == words[start - 1 + lag]:
            start -= 1
        while end < len(words) and words[end] == words[end - lag]:
            end += 1
        if end - start >= max(self.least_words, self.least_repeats * lag):
            # The same stretch also has the multiples of its smallest period.
            self.runs[start, end] = min(lag, self.runs.get((start, end), lag))
            self.latest[lag] = start, end
        return end


def find_runs(words: list, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, smallest period), in order; ``least_repeats`` must be 3 or more."""
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    return _Diagonals(words, least_words, least_repeats).find()


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run, what follows its first period goes."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def periodic_runs(text: Column, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> Column:
    """``runs`` (an array of ``start``, ``length``, ``period``, in this order) and ``collapsed`` of each text.

    Words are split at ASCII white space and numbered from 0. ``collapsed`` has the words without
    repetitions, joined by one space. Null, empty and blank texts have no runs and collapse to an empty text.
    """

    @text_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def compute(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for run in slices(texts.cast(pa.binary())):
            for words in ((t or b"").split() for t in run):
                runs = find_runs(words, least_words, least_repeats)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                collapsed.append(b" ".join(collapse(words, runs) if runs else words))
        return pa.StructArray.from_arrays([pa.array(found, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    return compute(text)
