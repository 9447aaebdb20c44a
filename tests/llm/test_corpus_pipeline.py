"""Each stage of the corpus pipeline on small tables with known results. All texts are made up for the tests."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from trafficlens.llm import byte_bpe

OWN = {"aa": "thing with other than shall and these those where", "bb": "noch nicht zwischen werden auch immer wieder weil"}
COLUMNS = "doc_id long, text string, lang string, _found string, found string"


def text(rng, lang, n=60):
    return " ".join(rng.choice(OWN[lang].split()) + rng.choice(["", "", "ing" if lang == "aa" else "ung"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """160 documents, every fourth toxic; then a benchmark item inside a text, copies, and texts without letters."""
    rng, path = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text(rng, "aa" if k % 3 else "bb") + (" zonkard zonkist" if k % 4 == 0 else ""), "aa" if k % 3 else "bb") for k in range(160)]
    item = " ".join(f"question{k}" for k in range(20))
    copied = text(rng, "aa", 200)
    rows += [(200, f"{text(rng, 'aa')} {item} {text(rng, 'aa')}", "aa"), (300, copied, "aa"), (301, copied, None), (302, f"{copied} ", "aa"),
             (400, "12 34 !", None), (401, None, None), (402, "", None)]
    spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns == docs.columns
    return {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in found.collect()}


def test_each_stage_drops_what_it_should(spark, folder):
    assert kept(spark, folder, "toxicity") == set(range(0, 160, 4))
    assert kept(spark, folder, "language") == {400, 401, 402}
    assert kept(spark, folder, "near_duplicates") == {301, 302, 402}
    assert kept(spark, folder, "decontamination") == {200}


def test_documents_of_unknown_language_are_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    found = pipeline.drop_undetermined_language(spark, docs, folder)
    assert found.count() == docs.count() - 3


def test_the_whole_pipeline(spark, folder):
    ids = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ids
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ids, special_tokens={})
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert set(found) == {k for k in range(160) if k % 4} | {300}
    for k, row in found.items():
        tokens = library.encode_ordinary(texts[k])
        assert (row.n_tokens, row.ids_sha256) == (len(tokens), sha256(" ".join(map(str, tokens)).encode()).hexdigest())
        assert row.decoded_sha256 == sha256(texts[k].encode()).hexdigest()
