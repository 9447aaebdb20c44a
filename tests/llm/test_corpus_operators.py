"""The corpus operators against brute force, the tokenizers' own libraries and exact round trips.

All texts are made up for the tests.
"""

import os
import random
import time
import zlib
from collections import Counter
from math import log

import numpy as np
import pytest
import regex
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F

from trafficlens.llm import byte_bpe, chats
from trafficlens.llm.bit_slices import top_inner_products
from trafficlens.llm.components import connected_components
from trafficlens.llm.decontamination import BlockIndex, find_benchmark_items
from trafficlens.llm.html_text import main_text
from trafficlens.llm.jobs import nearest_vectors
from trafficlens.llm.languages import fit_languages
from trafficlens.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from trafficlens.llm.piece_counts import PieceCounter
from trafficlens.llm.quality import document_statistics, fit_quality
from trafficlens.llm.toxicity import class_counts, score_toxicity, text_features

DOCS = "doc_id long, text string, lang string, code string"
ODD = [None, "", " \n\t", "a", "A  a\n\n b", "日本語のテキスト 😀", "don't I'll", "x" * 3000, "=" * 200, "é é ﬁ \x1c \xa0z", "<s> ▁ </s>"]


def sentence(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n))


def expected_fingerprint(text):
    words = regex.findall(r"[^\x20\x09-\x0D]+", regex.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    base = [sentence(rng, words, 150).split() for _ in range(12)]
    texts = list(ODD)
    for text in base:
        for _ in range(8):
            copy = list(text)
            copy[rng.randrange(150)] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, None, "extra") for i, t in zip(ids, texts)], DOCS).withColumn("component_id", F.lit("own"))
    codes = {i: expected_fingerprint(t) for i, t in zip(ids, texts)}
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            group[a] = min(group[b] for b in ids if (codes[a] ^ codes[b]).bit_count() <= 4)
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{codes[i]:016x}", group[i]) for i in ids}
    assert {r.doc_id for r in keep_one_of_each_group(docs).collect()} == set(group.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v")).union(
        spark.createDataFrame([(900, 901), (901, 900), (7, 7), (None, 3)], "u long, v long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{k: 1 for k in range(1, 201)}, 900: 900, 901: 900}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    own = {"aa": "thing with other than shall", "bb": "noch nicht zwischen werden auch", "cc": "être avec pour dans nous"}
    rows = [(k, sentence(rng, own[lang].split(), 15), lang, None) for k, lang in enumerate(sorted(own) * 40)]
    docs = spark.createDataFrame(rows, DOCS)
    odd = spark.createDataFrame([(1000 + k, t, None, None) for k, t in enumerate(ODD)], DOCS)
    model = fit_languages(docs.where("doc_id < 60").union(odd))
    found = docs.union(odd).withColumn("found", model.detect(F.col("text"))).select("*", "found.*").collect()
    assert all(r[2] == r[5] for r in found if 60 <= r.doc_id < 1000)
    assert [r[5] for r in found if r.doc_id in (1000, 1001, 1002, 1008)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found)
    assert fit_languages(odd).languages == []
    assert odd.select(fit_languages(odd).detect(F.col("text"))["lang"]).distinct().count() == 1


def many_words(n):
    """Texts of ``n`` different words of five characters, nearly all of whose n-grams occur once."""
    chars = np.random.default_rng(10).integers(0x4E00, 0x9F00, (n, 5)).astype(np.uint32)
    words = [w.tobytes().decode("utf-32-le") for w in chars]
    return [" ".join(words[k:k + 1000]) for k in range(0, n, 1000)]


def test_a_rare_language_beside_millions_of_other_grams(spark):
    rows = [(k, t, "big", None) for k, t in enumerate(many_words(450_000))]
    docs = spark.createDataFrame([*rows, (-1, "zwischen", "rare", None)], DOCS)
    model = fit_languages(docs)
    assert model.languages == ["big", "rare"]
    assert model.weights.shape == fit_languages(docs.where("doc_id < 1")).weights.shape
    assert docs.where("doc_id < 0").select(model.detect(F.col("text"))["lang"]).first()[0] == "rare"


def test_benchmark_items_in_documents(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    items = [sentence(rng, words, n) for n in (8, 20, 45, 45)]
    near = items[2].split()
    near[0] = "changed"
    rows = [(1, f"{sentence(rng, words)} {items[0].upper()} {sentence(rng, words)}"), (2, " ".join(near)),
            (3, sentence(rng, words, 200)), (4, f"{items[1]} {items[3]}"), (5, " ".join(items[2].split()[:20])), (6, "yes"), (7, "no yes no YES"),
            *((100 + k, t) for k, t in enumerate(ODD))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([*enumerate(items), (7, "Yes"), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 2), (4, 1), (4, 3), (6, 7), (7, 7)}
    assert (found[1, 0].first_word, found[1, 0].n_words, found[1, 0].similarity) == (40, 8, 1.0)
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_equal_brute_force(spark):
    """Every window is compared with every item of its length, by the weighted similarity of five-word shingles."""
    rng = random.Random(12)
    words = [f"w{k}" for k in range(40)]
    items = [[rng.choice(words) for _ in range(rng.randrange(1, 30))] for _ in range(60)]
    texts = []
    for _ in range(300):
        text = [rng.choice(words) for _ in range(rng.randrange(60))]
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append((text[:20] + copy + text[20:] if rng.random() < 0.7 else copy)[:rng.choice([25, 99])])

    def bag(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))

    expected = set()
    for doc, text in enumerate(texts):
        for item, own in enumerate(items):
            size = min(len(own), len(text))
            bags = [bag(text[i:i + size]) for i in range(len(text) - size + 1)] if size else []
            best = max(((a & bag(own)).total() / (a | bag(own)).total() for a in bags), default=0)
            if best >= 0.8:
                expected.add((doc, item, round(best, 9)))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in find_benchmark_items(docs, benchmark).collect()}
    assert len(expected) > 100 and found == expected


def test_blocks_find_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(13)
    codes = rng.integers(0, 1 << 63, 200, np.uint64)
    for radius in (0, 3, 16, 25):
        flips = [rng.choice(64, rng.integers(0, radius + 4), replace=False).astype(np.uint64) for _ in codes]
        asked = codes ^ np.array([np.bitwise_or.reduce(np.uint64(1) << f, initial=np.uint64(0)) for f in flips])
        distance = np.bitwise_count(asked[:, None] ^ codes)
        assert {tuple(p) for p in np.argwhere(distance <= radius)} == set(zip(*(x.tolist() for x in BlockIndex(codes, radius).find(asked)[:2])))


def test_edited_benchmark_items_at_the_least_similarity(spark):
    rng = random.Random(9)
    items = [[f"{rng.random()}" for _ in range(49)] for _ in range(1000)]
    # One changed word takes 5 of 45 shingles away, so 40 of 50 are shared.
    docs = spark.createDataFrame([(k, " ".join([*w[:20], "changed", *w[21:]])) for k, w in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(k, k, 0.8) for k in range(1000)]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    words, bad = [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"], ["zonkard", "zonkist", "zonkeroo"]
    rows = [(k, sentence(rng, words, 60) + (f" {rng.choice(bad)}." if k % 4 == 0 else ""), None, None) for k in range(400)]
    docs = spark.createDataFrame([*rows, *((1000 + k, t, None, None) for k, t in enumerate(ODD))], DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(1000, None), (1001, 0)], "doc_id long, toxic int")
    score = {r[0]: r[1] for r in score_toxicity(docs, labels).select("doc_id", "score").collect()}
    assert all((score[k] >= 0.3) == (k % 4 == 0) for k in range(300, 400))
    assert score[1000] == score[1001] < 0.3
    assert score_toxicity(docs, labels.limit(0)).where("score >= 0.3").count() == 0
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_toxicity_of_a_language_with_few_labelled_texts(spark):
    """No single word of the rarer language is telling, but toxic texts have several with the same ending."""
    rng = random.Random(14)
    words, bad = [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"], ["zonkard", "zonkist", "zonkeroo"]
    rare = [f"{a}{b}{c}" for a in ("ver", "ent", "auf") for b in "mnprst" for c in ("ung", "heit", "lich")]
    rows = []
    for k in range(900):
        toxic, own = k % 4 == 0, k % 5 == 1
        text = [rng.choice(rare if own else words) for _ in range(90)]
        for _ in range(5 * toxic):
            text[rng.randrange(90)] = f"{rng.choice('mnprst')}o{rng.choice(['zung', 'zheit', 'zlich'])}" if own else rng.choice(bad)
        rows.append((k, " ".join(text), None, None))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)], "doc_id long, toxic int")
    score = {r[0]: r[1] for r in score_toxicity(docs, labels).select("doc_id", "score").collect()}
    right = [(score[k] >= 0.3) == (k % 4 == 0) for k in range(600, 900) if k % 5 == 1]
    assert sum(right) >= 0.95 * len(right)


def test_toxicity_counts_every_gram(spark):
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(many_words(600_000))], DOCS)
    assert class_counts(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))).count() > 2_000_000


def slow_differences(texts, labels):
    """For each word the difference of its Kneser-Ney log-likelihoods, worked out one character at a time."""
    def grams(word):
        marked = "^^^^" + word + "$"
        return [marked[k - 4:k + 1] for k in range(4, len(marked))]

    counts = [{5: Counter(g for text, own in zip(texts, labels) if own == label for w in text.split() for g in grams(w))} for label in (0, 1)]
    shared, distinct = {}, {*counts[0][5], *counts[1][5]}
    for order in (4, 3, 2, 1):
        shared[order] = Counter(g[-order:] for g in distinct)
        distinct = {*shared[order]}

    def likelihood(gram, own):
        if not gram:
            return 1e-3
        table = own[5] if len(gram) == 5 else shared[len(gram)]
        peers = [n for g, n in table.items() if g[:-1] == gram[:-1]]
        backoff = likelihood(gram[1:], own)
        return (max(table[gram] - 0.75, 0) + 0.75 * len(peers) * backoff) / sum(peers) if peers else backoff

    return lambda word: sum(log(likelihood(g, counts[1])) - log(likelihood(g, counts[0])) for g in grams(word))


@pytest.mark.parametrize("frequent", [0, 100, 100_000])
def test_toxicity_features_match_a_slow_version(spark, frequent):
    """However few n-grams every task knows, each text gets the same."""
    rng = random.Random(15)
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 7))) for _ in range(40)]
    texts = [sentence(rng, words[:30 if k < 20 else 40], rng.randrange(1, 30)) for k in range(30)]
    docs = spark.createDataFrame([*((k, t, None, None) for k, t in enumerate(texts)), (30, "", None, None), (None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, toxic int")
    difference = slow_differences(texts[:20], [k % 2 for k in range(20)])
    found = {r.doc_id: r for r in text_features(docs, class_counts(docs, labels), frequent).collect()}
    assert len(found) == 32 and found[30][2:] == found[None][2:] == (0, 0, 0, 0)
    for k, text in enumerate(texts):
        each = [difference(w) for w in text.split()]
        assert found[k].per_char == pytest.approx(sum(each) / sum(len(w) + 1 for w in text.split()), abs=1e-9)
        assert found[k].most == pytest.approx(max(each))
        assert found[k].suspicion == pytest.approx(sum(min(max(d - 2, 0), 3) for d in each) / len(each) ** 0.5, abs=1e-9)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    words = [f"{a}{b}n" for a in "bcdfghkl" for b in "aeiou"]
    rows = [(k, sentence(rng, words, rng.randrange(20, 90)) if k % 3 else " ".join([rng.choice(words).upper() + "!!"] * 30)) for k in range(300)]
    docs = spark.createDataFrame([*rows, *((1000 + k, t) for k, t in enumerate(ODD))], "doc_id long, text string").select(
        "doc_id", document_statistics(F.col("text")).alias("statistics"), F.when(F.col("doc_id") < 1000, (F.col("doc_id") % 3 > 0).cast("int")).alias("quality"))
    score = {r[0]: r[1] for r in docs.select("doc_id", fit_quality(docs.where("doc_id < 200")).score(F.col("statistics"))).collect()}
    assert all((score[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300))
    assert all(0 <= s <= 1 for s in score.values())
    assert docs.select(fit_quality(docs.limit(0)).score(F.col("statistics"))).count() == 300 + len(ODD)


def random_texts(n):
    rng = random.Random(6)
    return ODD + ["".join(rng.choice("ab the.\n'=-▁é1 s") for _ in range(90)) for _ in range(n)]


def test_piece_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(t,) for t in random_texts(300)], "text string")
    for text, count in docs.select("text", PieceCounter(path).counts(F.col("text"))).collect():
        assert count == len(library.encode(text or "")), text


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_bpe_equals_the_library_and_round_trips(spark, bpe):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ids, special_tokens={})
    docs = spark.createDataFrame([(t,) for t in random_texts(300)], "text string").withColumn("ids", bpe.encode(F.col("text")))
    for text, ids, data in docs.withColumn("bytes", bpe.decode(F.col("ids"))).collect():
        assert ids == library.encode_ordinary(text or ""), text
        assert data == (text or "").encode()


def test_prefix_tokens_after_appends_and_edits(bpe):
    rng = random.Random(7)
    for _ in range(60):
        text = bytes(rng.choice(b"abet hing") for _ in range(70))
        start = rng.randrange(60)
        end = start + rng.randrange(9)
        edited = byte_bpe.PrefixTokens(bpe).append(text[:30]).append(text[30:]).replace(start, end, b"the")
        assert edited.tokens() == byte_bpe.PrefixTokens(bpe).append(text[:start] + b"the" + text[end:]).tokens()


def test_reply_trees_become_conversations(spark):
    marks = "\\### <turn user> </turn>\n\\l ok"
    rows = [(1, 1, None, 0.0, "user", "Hi"), (1, 2, 1, 1.0, "assistant", marks), (1, 3, 1, 5.0, "assistant", "Hello"),
            (1, 4, 2, 2.0, "user", None), (2, 1, 9, None, None, "lost parent"), (3, 1, 2, 0.0, "user", "a"), (3, 2, 1, 0.0, "user", "circle")]
    rows += [(4, k, k - 1 or None, 0.0, "user", str(k)) for k in range(1, 60)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    written = {(r.tree, r.branch): r for r in chats.format_conversations(messages.union(messages.limit(2))).collect()}
    assert set(written) == {(1, 1), (1, 2), (2, 1), (4, 1)}
    assert chats.read_turns(written[1, 1].text) == [("user", "Hi"), ("assistant", "Hello")]
    assert chats.read_turns(written[1, 2].text) == [("user", "Hi"), ("assistant", marks), ("user", "")]
    (span,) = written[1, 2].learned
    assert chats.unescape(written[1, 2].text[span.start:span.end]) == marks
    assert [t for _, t in chats.read_turns(written[4, 1].text)] == [str(k) for k in range(1, 60)]
    assert chats.format_conversations(messages.limit(0)).count() == 0


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-4, 5, (300, 6))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (901, [])], "vec_id long, vector array<int>").withColumn("rank", F.lit("clash"))
    found = top_inner_products(table, table.where("vec_id % 20 = 0"), 7).collect()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:7]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert got == [(n, k, scores[k]) for n, k in enumerate(best, 1)]
    few = table.where("vec_id < 3")
    assert top_inner_products(few, few, 7).count() == 6
    assert top_inner_products(few.limit(0), few, 7).count() == 0


def test_inner_products_of_very_large_vectors(spark):
    rng = random.Random(15)
    size = [0, 1, 30, 40, 61]
    rows = [(k, [rng.choice([-1, 1]) * rng.randrange(1 << rng.choice(size) if k % 3 else 9) for _ in range(4)]) for k in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    vectors, end = dict(rows), (1 << 63) - 1
    for query in (0, 1, 20, 61):
        scores = {k: max(-end, min(sum(a * b for a, b in zip(v, vectors[query])), end)) for k, v in rows if k != query}
        best = sorted(scores, key=lambda k: (-scores[k], k))[:5]
        found = top_inner_products(table, table.where(f"vec_id = {query}"), 5).orderBy("rank").collect()
        assert [r.score for r in found] == [scores[k] for k in best]
        assert all(scores[r.vec_id] == r.score for r in found)


def test_nearest_vectors_of_floats(spark, tmp_path):
    """Huge but finite components take part; null, infinite and undefined ones don't."""
    rows = [(0, [1.0, 0.5]), (1, [3.0e8, -1.0]), (2, [0.015, 0.0]), (3, [float("inf"), 0.0]), (4, [None, 1.0]), (5, None), (6, [3.0e38, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = [tuple(r) for r in nearest_vectors(spark, str(tmp_path)).orderBy("rank").collect()]
    assert found == [(0, 1, 6, (1 << 63) - 1), (0, 2, 1, 64 * 64 * 300_000_000 - 64 * 32), (0, 3, 2, 0)]


def test_components_of_a_star_and_many_pairs(spark):
    star = spark.range(1, 5000).select(F.lit(7_000_000).alias("u"), "id")
    pairs = spark.range(10_000, 20_000, 2).select("id", (F.col("id") + 1).alias("v"))
    found = connected_components(star.union(pairs).toDF("u", "v"))
    assert found.where("component = 1").count() == 5000 and found.where("component >= 10000").groupBy("component").count().count() == 5000


def test_main_text_of_pages():
    article = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n text&nbsp;here, long enough to count.<br>next<p>Second para<i>graph</i> of some length."
    page = f"""<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Menu</a></ul></nav>
        <div class="ad">Buy</div><!-- no --><article>{article}</article><div id="comments"><p>Reader's comment</p></div><footer>(c)</footer></body></html>"""
    assert main_text(page) == "Title & more First bold text here, long enough to count. next Second paragraph of some length."
    assert [main_text(h) for h in (None, "", "<p>", "<nav>x</nav>", "only text", "<b")] == ["", "", "", "", "only text", "<b"]


def test_main_text_keeps_all_sections_and_the_headline():
    sections = [[f"Part {k} paragraph {n} {'text ' * 16}end." for n in range(size)] for k, size in enumerate((10, 3, 2))]
    headline = "A headline of about forty characters"
    body = "".join("<section>" + "".join(f"<p>{p}</p>" for p in s) + "</section>" for s in sections)
    links = "<div><a href='/a'>One page</a> <a href='/b'>Another page</a></div>"
    expected = " ".join([headline, *(p for s in sections for p in s)])
    for menu in ("", links):
        for page in (f"{menu}<article><h1>{headline}</h1>{body}</article>", f"{menu}<main><h1>{headline}</h1><article>{body}</article></main>",
                     f"{menu}<h1>{headline}</h1><article>{body}</article>", f"<div>{menu}<h1>{headline}</h1><div>{body}</div></div>"):
            assert main_text(f"<html><body>{page}<footer>(c)</footer></body></html>") == expected


def test_main_text_inside_wrappers_named_like_asides():
    text = " ".join(f"Sentence {k} of the article." for k in range(40))
    related = "<div class='related'><a href='/a'>Another article</a></div>"
    comments = "<div id='comments'>" + "<p>A reader's long comment on it.</p>" * 90 + "</div>"
    for wrapper in ("div class='no-sidebar'", "div class='content has-related'", "div class='widget'", "div id='share'", "form id='page'"):
        for tag in ("article", "div"):
            page = f"<{wrapper}><{tag}><p>{text}</p></{tag}>{related}</{wrapper.split()[0]}>"
            assert main_text(f"<body>{page}</body>") == text
            assert main_text(f"<body><{tag}><p>{text}</p></{tag}>{related}{comments}</body>") == text
    section = "<section id='related-work'><p>" + "Earlier work found the same. " * 20 + "</p></section>"
    assert main_text(f"<article><p>{text}</p>{section}</article>").count("Earlier work") == 20


def test_main_text_without_long_adverts_notices_and_furniture():
    text = " ".join(f"Sentence {k} of the article." for k in range(40))
    long = "Buy the best things here and now. " * 60
    for part in ("div class='ad'", "div class='cookie notice'", "aside", "div id='sidebar'", "form"):
        for tag in ("article", "div"):
            assert main_text(f"<body><{tag}><p>{text}</p><{part}><p>{long}</p></{part.split()[0]}></{tag}></body>") == text
            assert main_text(f"<body><{part}><p>{long}</p></{part.split()[0]}><{tag}><p>{text}</p></{tag}></body>") == text
    paragraphs = f"<p>{text}</p>" * 3
    for top, end in (("<div>All the news there is</div>", "<div>© 2026 Example. All rights reserved.</div>"),
                     ("<div><p>All the news</p></div>", "<p>Copyright 2026 Example</p>")):
        assert main_text(f"<body>{top}<div><div>{paragraphs}</div></div>{end}</body>") == " ".join([text] * 3)


def test_main_text_of_broken_pages_takes_linear_time():
    n = 50_000
    for page in ("<b>x" * n, "<div>x" * n, "<b '" * n, '<a href="x>y ' * n, "<script" * n, "<p><div>" + "<b>" * n + "<h2>x" * n, "<!-- >" * n,
                 "<div class='ad'>" * n + "x", "<ul><li><p>x" * n):
        start = time.process_time()
        main_text(page)
        assert time.process_time() - start < 10  # with the square of the length it would be minutes
    assert main_text("<div class='ad'>" * 3 + "x") == "x"


def test_checksum_of_ids_matches_python(spark):
    rows = spark.range(50).select("id", F.crc32(F.col("id").cast("string").cast("binary"))).collect()
    assert all(zlib.crc32(str(i).encode()) == c for i, c in rows)
