"""Prepares the table ``documents`` for training: drops what shouldn't be learned from, then encodes the rest.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and works on all that the step
before it kept; all but the last return documents with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.byte_bpe import ByteBpe
from trafficlens.llm.decontamination import find_benchmark_items
from trafficlens.llm.jobs import encode_documents, table, tokenizer
from trafficlens.llm.languages import UNDETERMINED, fit_languages
from trafficlens.llm.near_duplicates import keep_one_of_each_group
from trafficlens.llm.toxicity import score_toxicity
from trafficlens.session import run_dir

#: Documents with this toxicity score or more are dropped.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the models of toxic and ordinary text find toxic."""
    toxic = score_toxicity(docs, table(spark, data_dir, "labels")).where(F.col("score") >= TOXIC_FROM).distinct().alias("toxic")
    same = F.col("docs.doc_id").eqNullSafe(F.col("toxic.doc_id")) & (F.xxhash64("docs.text") == F.col("toxic.text_key"))
    return docs.alias("docs").join(toxic, same, "left_anti")


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is ambiguous.

    If no document says its language, there is none to tell apart, and all with letters are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = model.detect(F.col("text"))
    # The whole row is set aside, so no column can clash with what was found.
    kept = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    return kept.where((F.col("found.lang") != UNDETERMINED) & ~F.col("found.ambiguous")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    leaked = find_benchmark_items(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens: their number, and digests of the ids and of the decoded bytes."""
    return encode_documents(docs, ByteBpe.from_file(tokenizer("byte_bpe_50k.tiktoken")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is stored in the shared folder before the next reads it."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
