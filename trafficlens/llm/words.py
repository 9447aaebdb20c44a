"""Character n-grams of words, and values worked out once for each distinct word."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits that a packed n-gram spends on a character; characters beyond share codes.
CHAR_BITS = 12
#: Cut off both ends of a word before its n-grams are taken.
PUNCTUATION = ".,;:!?|%&$#*\"'`()[]{}<>-_=+/\\~^@«»„“”‘’…–—"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Distinct words that one task counts before it passes the counts of their n-grams on.
COUNTED_WORDS = 300_000
#: Words whose n-grams are held at a time.
WORDS_AT_ONCE = 50_000
#: Bytes of text whose words are held at a time, unless one text is longer.
SLICE_BYTES = 1_000_000

_START, _END = "\x02", "\x03"


def packed_grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each character of each word with the ``order - 1`` before it, as one integer, and the word's index.

    Words are taken in lower case without outer punctuation, with marks for their start and
    end. The last character is in the lowest bits, so a mask gives the shorter n-grams.
    """
    line = "".join(_START * (order - 1) + w.lower().strip(PUNCTUATION) + _END for w in words)
    chars = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    half = 1 << (CHAR_BITS - 1)
    codes = np.where(chars < half, chars, half + (chars * 2654435761 >> 7) % half)
    grams = np.zeros(len(codes), np.int64)
    for back in range(min(order, len(codes))):
        grams[back:] |= codes[:len(codes) - back] << (CHAR_BITS * back)
    real = chars != ord(_START)
    ends = chars == ord(_END)
    return grams[real], (np.cumsum(ends) - ends)[real]


def slices(texts: pa.Array) -> Iterator[list]:
    """The values of an array of texts, in runs of a bounded number of bytes but at least one text."""
    sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


def small_batches(spark: SparkSession | None = None) -> None:
    """Have Spark pass texts to Python a thousand rows at a time, unless the session sets a number of its own.

    Spark's default of 10,000 suits narrow rows; of whole documents it would hold several large batches for each task.
    """
    spark = spark or SparkSession.active()
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, "1000")


def text_udf(returns: str) -> Callable:
    """``arrow_udf`` for functions of whole texts."""
    small_batches()
    return F.arrow_udf(returns)


def words_of_texts(texts: list[str | None]) -> list[list[str]]:
    """The words of each text, split at white space; null has none."""
    return [(text or "").split() for text in texts]


class Numbers(dict):
    """Numbers words in the order of their first lookup."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordValues:
    """Looks up a row of numbers for each word; ``compute`` makes those of many new words at once.

    Words are forgotten once there are more than ``limit``, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[list], np.ndarray], limit: int = 250_000):
        self.compute, self.limit = compute, limit
        self.numbers, self.rows = Numbers(), None

    def __call__(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of all texts in order, and where each text starts, with the end last."""
        if len(self.numbers) > self.limit:
            self.numbers, self.rows = Numbers(), None
        starts = np.cumsum([0, *map(len, texts)])
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64, starts[-1])
        new, self.numbers.new = self.numbers.new, []
        if new or self.rows is None:
            parts = [self.compute(new[k:k + WORDS_AT_ONCE]) for k in range(0, max(len(new), 1), WORDS_AT_ONCE)]
            self.rows = np.concatenate(parts if self.rows is None else [self.rows, *parts])
        return self.rows[found], starts


def reduce_texts(reduce: np.ufunc, rows: np.ndarray, starts: np.ndarray, empty: float = 0.0) -> np.ndarray:
    """``reduce`` over the rows of each text; ``empty`` for texts without words."""
    out = np.full((len(starts) - 1, *rows.shape[1:]), empty, np.float64)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = reduce.reduceat(rows, starts[full], axis=0)
    return out


def count_grams(texts: DataFrame, text: str, label: str, order: int,
                fold: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """How often each n-gram of ``packed_grams`` occurs in the texts of each label: ``label``, ``gram``, ``n``.

    ``fold`` may turn the n-grams into other numbers, to be counted instead. A label and n-gram may
    have several rows, whose counts add up: each task has summed what it saw.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for name, words, times in ((name, [*counter][k:k + WORDS_AT_ONCE], [*counter.values()][k:k + WORDS_AT_ONCE])
                                       for name, counter in counters.items()
                                       for k in range(0, len(counter), WORDS_AT_ONCE)):
                grams, word = packed_grams(words, order)
                grams = fold(grams) if fold else grams
                distinct, at = np.unique(grams, return_inverse=True)
                n = np.bincount(at, np.array(times)[word], len(distinct))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(distinct), pa.string()), pa.array(distinct), pa.array(n.astype(np.int64))],
                    ["label", "gram", "n"])
            counters.clear()

        counters: defaultdict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            names = iter(batch[1].to_pylist())
            for words in chain.from_iterable(map(words_of_texts, slices(batch[0]))):
                counters[next(names)].update(words)
                if sum(map(len, counters.values())) > COUNTED_WORDS:
                    yield from counted()
        yield from counted()

    small_batches(texts.sparkSession)
    chosen = texts.select(F.col(text), F.col(label).cast("string"))
    return chosen.mapInArrow(count, "label string, gram long, n long")
