"""The operators applied to whole input tables; each function takes (spark, data_dir)."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.bit_slices import top_inner_products
from trafficlens.llm.byte_bpe import ByteBpe
from trafficlens.llm.chats import format_conversations, linear_messages, read_turns, unescape
from trafficlens.llm.decontamination import find_benchmark_items
from trafficlens.llm.html_text import extract_text
from trafficlens.llm.languages import fit_languages
from trafficlens.llm.lexical_search import search_texts
from trafficlens.llm.near_duplicates import near_duplicate_groups
from trafficlens.llm.periodic_runs import periodic_runs
from trafficlens.llm.piece_counts import PieceCounter
from trafficlens.llm.quality import document_statistics, fit_quality
from trafficlens.llm.toxicity import score_toxicity
from trafficlens.llm.words import text_udf
from trafficlens.session import ensure_checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def _held_out(folds: int, fold: int):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is kept from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = _held_out(4, 2)
    return (score_toxicity(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labelled documents is kept from training."""
    docs, held_out = table(spark, data_dir, "documents"), _held_out(4, 2)
    found = fit_languages(docs.where(~held_out)).detect(F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents repeat, and where."""
    return find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``doc_id`` with the number and a digest of each text's token ids, and a digest of what they decode to."""
    found = docs.select("doc_id", bpe.round_trip(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as tokens of the byte-level vocabulary, and back."""
    return encode_documents(table(spark, data_dir, "documents"), ByteBpe.from_file(tokenizer("byte_bpe_50k.tiktoken")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counter = PieceCounter(tokenizer("piece_bpe_32k.model"))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counter.counts(F.col("text")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > 4096)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is kept from training."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, data_dir, "documents").select(
        "doc_id", _held_out(3, 1).alias("held_out"), document_statistics(F.col("text")).alias("statistics")).checkpoint()
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return (docs.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def _read_back(text: Column, learned: Column) -> Column:
    """Digests of a written conversation's turns and of the texts to learn, as read from it."""

    @text_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def compute(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            turns = read_turns(text)
            said = "".join(unescape(text[s["start"]:s["end"]]) for s in own)
            rows.append((len(turns), sha256("".join(f"{role}\n{t}\n" for role, t in turns).encode()).hexdigest(),
                         len(said), sha256(said.encode()).hexdigest()))
        columns = zip(*rows) if rows else [[]] * 4
        kinds = zip(columns, (pa.int64(), pa.string()) * 2)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in kinds],
                                          ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return compute(text, learned)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Every conversation (``conv_id``, ``turn``, ``role``, ``text``) written for training, with digests read back from it.

    Turns without a ``conv_id`` belong to no conversation and are left out. A conversation is written by one task.
    """
    written = format_conversations(linear_messages(turns.select("conv_id", "turn", "role", "text")))
    found = written.select(F.col("tree").alias("conv_id"), _read_back(F.col("text"), F.col("learned")).alias("found"),
                           F.length("text").cast("long").alias("formatted_chars"))
    return found.select("conv_id", "found.*", "formatted_chars")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, in steps of 1/64."""
    # Beyond a long, steps are cut off at its ends; its very smallest has no opposite.
    whole = F.transform("embedding", lambda x: F.greatest(F.floor(x.cast("double") * 64), F.lit(1 - (1 << 63))))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(sound).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def text_runs(docs: DataFrame) -> DataFrame:
    """The repetitive stretches of every document: their number, the longest one, and digests of all and of the text without them."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest run comes first; of equally long ones, that with the smallest start, then period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.length")).alias("length"), F.col("longest.period").alias("period"),
                    F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return search_texts(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 20)
