"""The language of texts by error-correcting output codes.

Every language has a codeword of bits. For each bit, a linear classifier over character
n-grams tells the languages with a 1 from those with a 0. The answer is the language whose
codeword loses least against the classifiers' margins; bits that are unreliable for a
language weigh less. A few wrong bits don't change the answer, and a text between two
codewords is marked as ambiguous.

The classifiers know an n-gram by its hash, one of a fixed number of buckets. So a model is as
large for a whole crawl as for a few texts, and no n-gram is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.words import WordValues, count_grams, packed_grams, reduce_texts, slices, text_udf, words_of_texts

UNDETERMINED = "und"
ORDER = 3
#: N-grams are hashed into 2 to the power of this many buckets.
BUCKET_BITS = 18
#: Bits of a codeword, at least; many languages get more.
LEAST_BITS = 15
#: Added to every n-gram's share in a language, so that rare ones decide little.
SMOOTHING = 1e-5
#: N-grams of a short text, for which the classifiers' reliability is worked out.
SHORT = 20
#: Buckets whose weights are worked out at a time.
BUCKETS_AT_ONCE = 1 << 16
#: Texts whose score is lower are ambiguous.
AMBIGUOUS_BELOW = 0.55


def codewords(languages: int) -> np.ndarray:
    """A codeword of 1 and -1 for each language; of many drawn sets, the one whose closest pair is farthest apart."""
    bits, rng = max(LEAST_BITS, ceil(10 * log2(max(languages, 2)))), np.random.default_rng(0)
    best, farthest = np.ones((languages, bits)), -1
    for _ in range(200 if languages > 1 else 0):
        # Each bit is 1 for half of the languages, so none is the same for all.
        drawn = np.argsort(rng.random((bits, languages))).T % 2 * 2.0 - 1
        closest = ((bits - drawn @ drawn.T) / 2 + bits * np.eye(languages)).min()
        if closest > farthest:
            best, farthest = drawn, closest
    return best


def buckets(grams: np.ndarray) -> np.ndarray:
    """The bucket of each packed n-gram."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """``weights`` of each bucket of n-grams for each bit, ``codes`` and ``trust`` of each bit for each language."""

    languages: list[str]
    weights: np.ndarray
    codes: np.ndarray
    trust: np.ndarray

    def words(self, words: list[str]) -> np.ndarray:
        """For each word the sum of its n-grams' weights for each bit, and their number last."""
        grams, word = packed_grams(words, ORDER)
        weights = self.weights[buckets(grams)]
        starts = np.searchsorted(word, np.arange(len(words)))
        sums = np.add.reduceat(weights, starts, axis=0) if len(words) else weights
        return np.column_stack([sums, np.bincount(word, minlength=len(words))]).astype(np.float32)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's language and its score."""
        loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.codes, -30, 30)))
        loss = (loss * self.trust).sum(2)
        likely = np.exp((loss.min(1, keepdims=True) - loss) * self.codes.shape[1])
        return loss.argmin(1), 1 / likely.sum(1)

    def detect(self, text: Column) -> Column:
        """``lang``, ``score`` (0 to 1) and ``ambiguous``; ``und`` with score 0 for null and texts without letters."""
        names = np.array([*self.languages, UNDETERMINED])

        @text_udf("lang string, score double")
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            values = WordValues(self.words)
            for texts in batches:
                lang, score = [np.empty(0, int)], [np.empty(0)]
                for run in slices(texts):
                    sums = reduce_texts(np.add, *values(words_of_texts(run)))
                    best, sure = self.decode(sums[:, :-1] / np.maximum(sums[:, -1:], 1))
                    lang.append(best)
                    score.append(sure)
                yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(lang)], pa.string()),
                                                  pa.array(np.concatenate(score))], ["lang", "score"])

        if not self.languages:
            found = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        else:
            found = compute(text)
        letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.struct(F.when(letters, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
                        F.when(letters, found["score"]).otherwise(0.0).alias("score"),
                        (letters & (found["score"] < AMBIGUOUS_BELOW)).alias("ambiguous"))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit to the columns ``text`` and ``lang`` of all rows where ``lang`` isn't null.

    Every language counts the same, however many texts it has, and every n-gram of every text is counted.
    A language sends at most one row for each bucket to the driver. Without any language, every text is
    undetermined.
    """
    found = (count_grams(docs.where("lang is not null"), "text", "lang", ORDER, buckets)
             .groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = found["label"].combine_chunks().dictionary_encode()
    order = np.argsort(names.dictionary.to_numpy(zero_copy_only=False).astype(str))
    languages = [names.dictionary[int(k)].as_py() for k in order]
    lang, n, bucket = np.argsort(order)[names.indices.to_numpy()], found["n"].to_numpy(), found["gram"].to_numpy()
    share = n / np.bincount(lang, n, len(languages))[lang]
    by_bucket = np.argsort(bucket, kind="stable")
    lang, bucket, share = lang[by_bucket], bucket[by_bucket], share[by_bucket]
    codes = codewords(len(languages))
    weights = np.zeros((1 << BUCKET_BITS, codes.shape[1]), np.float32)
    mean, square = np.zeros(codes.shape), np.zeros(codes.shape)
    for at in range(0, len(weights) if languages else 0, BUCKETS_AT_ONCE):
        rows = slice(*np.searchsorted(bucket, [at, at + BUCKETS_AT_ONCE]))
        shares = np.zeros((len(languages), BUCKETS_AT_ONCE))
        shares[lang[rows], bucket[rows] - at] = share[rows]
        sides = [(codes == side).T @ shares / np.maximum((codes == side).sum(0), 1)[:, None] for side in (1, -1)]
        part = (np.log(sides[0] + SMOOTHING) - np.log(sides[1] + SMOOTHING)).T
        weights[at:at + BUCKETS_AT_ONCE] = part
        mean += shares @ part
        square += shares @ part ** 2
    spread = np.sqrt(np.maximum(square - mean ** 2, 1e-12))
    trust = 1 / (1 + np.exp(-1.7 * mean * codes / spread * SHORT ** 0.5))  # close to the normal distribution's
    trust /= trust.sum(1, keepdims=True)
    return LanguageModel(languages, weights, codes, trust)
