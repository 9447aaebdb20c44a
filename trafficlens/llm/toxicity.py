"""Toxicity of texts by language models of toxic and of ordinary text.

Both models are Kneser-Ney models of the characters in a word. Each class has its own counts
of the longest n-grams; all shorter ones are shared, so an expression that a class has rarely
or never seen gets about the same likelihood from both and says little. A text is judged by
the difference of its two log-likelihoods per character, by what its suspicious words add up
to for its length, and by that of its most toxic word, which a long text can't dilute. Summed
up, weak signs count too, as they are all there is in languages with few labelled texts. A
logistic curve, fitted to labelled texts that the counts leave out, turns this into a score.

The models are one table that Spark keeps: what each n-gram tells, worked out by joins. Only its
most frequent rows, a fixed number, are given to every task. Words that need others are joined
to the whole table, once each, and then to the texts that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.lookup import KeyIndex
from trafficlens.llm.words import (CHAR_BITS, WordValues, count_grams, packed_grams, reduce_texts, slices, text_udf,
                                   words_of_texts)
from trafficlens.session import ensure_checkpoint_dir

CLASSES = ["ordinary", "toxic"]
ORDER = 5
DISCOUNT = 0.75
#: Likelihood of a character that no n-gram knows.
UNSEEN = 1e-3
#: Rows of the table of differences that every task gets, at most.
FREQUENT = 2_000_000
#: Of the labelled texts, one in so many fits the curve instead of the counts; and how many at most.
CURVE_SHARE, CURVE_ROWS = 8, 4000
#: A word is suspicious from this difference of its log-likelihoods on, and counts up to so much beyond it.
SUSPICIOUS, ENOUGH = 2.0, 3.0
#: What a text is judged by, and where the curve starts from: an intercept and a weight for each.
FEATURES = ["per_char", "suspicion", "most", "length"]
CURVE_PRIOR = np.array([-8.0, 0.0, 1.0, 0.8, 0.0])
#: How firmly each of them is held there.
CURVE_PENALTY = np.array([0.02, 0.02, 0.2, 1.0, 0.2])


def class_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How often each of the longest n-grams occurs in ordinary and in toxic texts: ``gram``, ``ordinary``, ``toxic``."""
    # Labels grow with the texts, so they are never broadcast; hashing them spares sorting whole texts.
    labelled = docs.select("doc_id", "text").join(labels.hint("shuffle_hash"), "doc_id")
    return count_grams(labelled, "text", "toxic", ORDER).groupBy("gram").agg(
        *(F.sum(F.when(F.col("label") == str(k), F.col("n")).otherwise(0)).alias(name) for k, name in enumerate(CLASSES)))


def _kneser_ney(count: str, backoff: Column) -> Column:
    """The discounted share of a count among the n-grams with the same context; what the discount frees goes to the backoff."""
    # A context has as many n-grams as there are codes of a character, at most.
    context = Window.partitionBy(F.shiftright("gram", CHAR_BITS))
    total, kinds = F.sum(count).over(context), F.count_if(F.col(count) > 0).over(context)
    known = (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * backoff) / total
    return F.when(total > 0, known).otherwise(backoff)


def _ending(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << CHAR_BITS * order) - 1))


def likelihood_differences(counts: DataFrame) -> DataFrame:
    """What n-grams tell: ``less``, the log-likelihood in toxic less that in ordinary text, and their number ``n``.

    ``counts`` are those of ``class_counts``. An n-gram shorter than the longest counts as often as there
    are different ones, one longer, that end with it. A context has a row as well, under its inverted bits:
    it holds for all n-grams that begin with it and were never counted, as their backoff is the same in both
    classes. Those with an unknown context tell nothing.
    """
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = levels[order + 1].groupBy(_ending(order).alias("gram")).agg(F.count("*").alias("n"))
    rows = levels[1].withColumn("backoff", F.lit(UNSEEN))
    for order in range(1, ORDER):
        shorter = rows.select(F.col("gram").alias("ending"), _kneser_ney("n", F.col("backoff")).alias("backoff"))
        rows = levels[order + 1].withColumn("ending", _ending(order)).join(shorter, "ending")
    ordinary, toxic = (F.ln(_kneser_ney(name, F.col("backoff"))) for name in CLASSES)
    freed = [F.when(F.sum(name) > 0, F.ln(DISCOUNT * F.count_if(F.col(name) > 0) / F.sum(name))).otherwise(0.0) for name in CLASSES]
    contexts = counts.groupBy(F.bitwise_not(F.shiftright("gram", CHAR_BITS)).alias("gram")).agg(
        (freed[1] - freed[0]).alias("less"), F.sum(F.col("ordinary") + F.col("toxic")).alias("n"))
    return rows.select("gram", (toxic - ordinary).alias("less"), (F.col("ordinary") + F.col("toxic")).alias("n")).union(contexts)


def _grams_of_words(words: DataFrame) -> DataFrame:
    """``word``, ``gram`` and its context, as in ``likelihood_differences``, for each n-gram of each word, as often as it has it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, word = packed_grams(batch[1].to_pylist(), ORDER)
            yield pa.RecordBatch.from_arrays([batch[0].take(pa.array(word)), pa.array(grams), pa.array(~(grams >> CHAR_BITS))],
                                             ["key", "gram", "context"])

    return words.select(F.xxhash64("word").alias("key"), "word").mapInArrow(split, "key long, gram long, context long")


def word_differences(words: DataFrame, differences: DataFrame) -> DataFrame:
    """For each distinct ``word`` its ``xxhash64`` as ``key``, and the sum ``less`` of its n-grams' differences."""
    known = differences.select("gram", "less")
    return (_grams_of_words(words).join(known, "gram", "left")
            .join(known.select(F.col("gram").alias("context"), F.col("less").alias("any")), "context", "left")
            .groupBy("key").agg(F.sum(F.coalesce("less", "any", F.lit(0.0))).alias("less")))


def _sums_of_texts(text: Column, frequent: pa.Table, whole: bool) -> Column:
    """Sums over each text's words, the greatest difference, the number of words and of characters, and the ``rest``.

    Unless ``frequent`` is the ``whole`` table of differences, the rest are the words with n-grams that it lacks; only
    their characters are summed up.
    """
    index = KeyIndex(frequent["gram"].to_numpy())
    less = np.append(frequent["less"].to_numpy(), 0.0)  # the last row, which a missing key finds

    def look_up(words: list[str]) -> np.ndarray:
        grams, word = packed_grams(words, ORDER)
        at = index.find(grams)
        missing = np.flatnonzero(at < 0)
        out = np.zeros((len(words), 3))
        if whole:
            at[missing] = index.find(~(grams[missing] >> CHAR_BITS))
        else:
            out[word[missing], 2] = 1
        out[:, 0] = np.where(out[:, 2] > 0, 0, np.bincount(word, less[at], len(words)))
        out[:, 1] = np.bincount(word, minlength=len(words))
        return out

    @text_udf("total double, chars double, suspicion double, most double, words long, rest array<string>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = WordValues(look_up)
        for texts in batches:
            sums, rest = [np.empty((0, 5))], []
            for run in slices(texts):
                words = words_of_texts(run)
                rows, starts = values(words)
                other = rows[:, 2] > 0
                sums.append(np.column_stack([
                    reduce_texts(np.add, rows[:, :2], starts),
                    reduce_texts(np.add, np.clip(rows[:, 0] - SUSPICIOUS, 0, ENOUGH), starts),
                    reduce_texts(np.maximum, np.where(other, -np.inf, rows[:, 0]), starts), np.diff(starts)]))
                rest += [[*compress(w, other[start:])] for w, start in zip(words, starts)] if other.any() else [[]] * len(run)
            columns = np.concatenate(sums).T
            yield pa.StructArray.from_arrays(
                [*map(pa.array, columns[:4]), pa.array(columns[4].astype(np.int64)), pa.array(rest, pa.list_(pa.string()))],
                ["total", "chars", "suspicion", "most", "words", "rest"])

    return compute(text)


def text_features(docs: DataFrame, counts: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``text_key`` (the text's ``xxhash64``) and the ``FEATURES`` of each row of ``docs``.

    ``per_char`` is the text's difference per character, ``most`` that of its most toxic word, ``suspicion`` the sum over
    suspicious words by the square root of the number of words, and ``length`` the logarithm of that number.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    differences = likelihood_differences(counts.checkpoint()).checkpoint()
    top = differences.orderBy(F.desc("n"), "gram").limit(frequent).select("gram", "less").toArrow()
    whole = differences.count() == len(top)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"),
                        _sums_of_texts(F.col("text"), top, whole).alias("sums")).select("row", "doc_id", "text_key", "sums.*")
    words = F.greatest("words", F.lit(1))
    features = ["doc_id", "text_key", (F.col("total") / F.greatest("chars", F.lit(1.0))).alias("per_char"),
                (F.col("suspicion") / F.sqrt(words)).alias("suspicion"), "most", F.ln(words).alias("length")]
    if whole:
        return texts.select(*features)
    texts = texts.checkpoint()
    rest = texts.select("row", F.explode("rest").alias("word"))
    more = F.least(F.greatest(F.col("less") - SUSPICIOUS, F.lit(0.0)), F.lit(ENOUGH))
    rest = (rest.groupBy("row", F.xxhash64("word").alias("key")).agg(F.count("*").alias("times"))
            .join(word_differences(rest.select("word").distinct(), differences), "key").groupBy("row")
            .agg(F.sum(F.col("less") * F.col("times")).alias("rest_total"), F.sum(more * F.col("times")).alias("rest_suspicion"),
                 F.max("less").alias("rest_most")))
    return (texts.join(rest, "row", "left")
            .withColumns({c: F.col(c) + F.coalesce(f"rest_{c}", F.lit(0.0)) for c in ("total", "suspicion")})
            .withColumn("most", F.greatest("most", "rest_most")).select(*features))


def _fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression held near ``CURVE_PRIOR`` by a small penalty, by Newton's method."""
    x, weights = np.column_stack([np.ones(len(features)), features]), CURVE_PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
        slope = x.T @ (p - labels) + CURVE_PENALTY * (weights - CURVE_PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(CURVE_PENALTY), slope)
        weights = weights - step * min(1, 2 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``text_key`` and ``score`` of each row of ``docs`` (``doc_id``, ``text``): 0 to 1, higher where toxic is likelier.

    The models learn from the texts for which ``labels`` (``doc_id``, ``toxic``) has 0 or 1: all but one
    in ``CURVE_SHARE`` are counted, and of the others ``CURVE_ROWS`` at most fit the curve. Labels with
    a null id or label are left out; one that repeats counts each time. A text without words gets the
    curve's lowest part. Without labelled texts every text gets a low score. ``text_key`` is the text's
    ``xxhash64``, which tells rows apart that have no id or the same.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(CURVE_SHARE))
    found = text_features(docs, class_counts(docs, labels.where(part != 0)), frequent).checkpoint()
    chosen = labels.where(part == 0).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(CURVE_ROWS)
    known = found.join(F.broadcast(chosen), "doc_id").select(*FEATURES, "toxic").toArrow()
    base, *weights = _fit_curve(np.column_stack([known[c].to_numpy() for c in FEATURES]), known["toxic"].to_numpy()).tolist()
    odds = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights)), F.lit(base))
    return found.select("doc_id", "text_key", (1 / (1 + F.exp(-odds))).alias("score"))
