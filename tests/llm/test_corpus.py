"""Corpus operators on small rows made up for the tests, odd ones included."""

import base64
import hashlib
import io
import os
import random
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seatwise.llm import archives, decontamination, embeddings, language, near_duplicates, packing, repeated_passages, token_ids, tokens, toxicity, urls

DOCS = "doc_id long, text string, score string, kept string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7)))
    long = " ".join(word() for _ in range(300))
    near = " ".join("changed" if k == 150 else w for k, w in enumerate(long.split()))
    passage = " ".join(long.split()[40:70])
    return [long, long, near, f"{word()} {word()} {passage} {word()}", "two words", "two words", "", None, "été ñ " * 30, "?!", " ".join(word() for _ in range(5000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[k][1] for k in range(11)] == [0, 0, 0, 3, 4, 4, 6, 7, 8, 9, 10]
    assert got[0] == (296, 0, True) and got[5] == (1, 4, False) and got[7] == (0, 7, True)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_passages_match_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in repeated_passages.cut_repeated_passages(docs).collect()}
    seen = set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, s in enumerate(strings):
            gone[i : i + 50] |= s in seen
        seen |= set(strings)
        assert bytes(got[k].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[k].n_bytes, got[k].n_removed) == (len(data), gone.sum())
    assert repeated_passages.cut_repeated_passages(empty).count() == 0


def test_texts_that_share_less_than_a_passage_stay_whole(spark):
    # One short line in very many surroundings: every string of 50 bytes occurs once.
    texts = spark.range(400_000).select(F.col("id").alias("doc_id"), F.format_string("the shared line ends before this number: %09d", "id").alias("text"))
    assert texts.where("octet_length(text) = 50").count() == 400_000
    assert repeated_passages.cut_repeated_passages(texts).where("n_removed > 0").count() == 0


def test_benchmark_passages(spark, docs, texts, empty, monkeypatch):
    words = texts[0].split()
    items = [(2, " ".join(words[10:25]).upper()), (10, "TWO -- words"), (3, None), (4, ""), (None, " ".join(words[100:110]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert (found[0].n_words, found[0].n_hit, found[0].item_ids) == (300, 25, ["2"])
    start, end = found[0].hit_spans[0]
    assert texts[0][start:end] == " ".join(words[10:25])
    assert found[4].item_ids == ["10"] and found[4].n_hit == 2 and not found[7].contaminated
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 100)  # several automata give the same
    parts = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert parts == found
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0


def test_language(spark, docs, empty):
    rows = [("the cat and the dog with that", "en"), ("der hund und die katze nicht", "de"), ("le chat et les chiens dans une", "fr"), (None, "en"), ("x", None)]
    model = language.fit_language_model(spark.createDataFrame(rows * 3, "text string, lang string"))
    assert [model.predict(t)[0] for t in ("the dog and that cat", "die katze und der hund", None, "", "12 !?")] == ["en", "de", "und", "und", "und"]
    assert language.identify_language(docs, model).count() == 11 and language.identify_language(empty, model).count() == 0
    assert language.fit_language_model(empty.withColumn("lang", F.lit("en"))).predict("text")[0] == "und"
    assert len({tuple(c) for c in language.codewords(40)}) == 40


def test_toxicity(spark, docs, empty):
    # Invented sentences: "grobble" stands for an insult.
    rows = [(k, f"the {k} house is a grobble place {k * 7}" if k % 2 else f"the {k} house is a quiet place {k * 7}") for k in range(200)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int"))
    assert model.score("a grobble again") > 0.5 > model.score("a quiet day") and model.score(None) == model.score("")
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == 11
    assert toxicity.score_toxicity(empty, toxicity.ToxicityModel()).count() == 0


def test_toxicity_reads_whole_clauses():
    # Invented sentences: "grobble" stands for an insult.
    model = toxicity.ToxicityModel({"grobble": 5.0})
    cases = {"she said that the old house is a grobble": "reported insult", "it is not at all like any other grobble": "negated insult",
             "you grobble never listen": "aimed insult", "a grobble": "plain insult", "kill one day soon all of you": "aimed threat", "no. a grobble": "plain insult"}
    assert {text: toxicity.KINDS[model.matches(text).argmax()] for text in cases} == cases
    assert all(np.count_nonzero(model.matches(text)) == 1 for text in cases)


def test_threats_without_examples(spark, small_dir):
    # The labelled texts hold insults only; the sentences below are made up.
    for folder in (small_dir, small_dir.replace("sf0.001", "sf0.01")):
        docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
        model = toxicity.fit_toxicity(docs, labels.where("crc32(cast(cast(doc_id as string) as binary)) % 5 != 0"))
        assert all(model.score(t) > 0.5 for t in ("I will kill you.", "we are going to hurt them", "ich werde dich töten"))
        assert all(model.score(t) < 0.5 for t in ("She said he would kill them.", "I will not hurt you.", "the weather is fine", "they shoot a film", None))


def test_token_counts_match_longest_match(docs, empty):
    vocabulary = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"bcd", b"cdef", b"abcdex", b" a"]
    automaton = tokens.LongestMatch.build(vocabulary)
    draw = random.Random(1)
    for _ in range(2000):
        word, n, at = bytes(draw.choice(b"abcdefx ") for _ in range(draw.randint(1, 12))), 0, 0
        while at < len(word):
            at += max(len(v) for v in vocabulary if word.startswith(v, at))
            n += 1
        assert automaton.count(word) == n
    assert tokens.LongestMatch.build([b"ab"]).count(b"abx") == 1
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path).collect()}[7] == 0 and tokens.count_tokens(empty, path).count() == 0


def test_packing(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    capacity = packing.Capacity(tokens=256, documents=4, attention=256 * 256)
    rows = packing.pack_documents(docs, path, capacity=capacity).toPandas().sort_values(["sequence_id", "offset"])
    by = rows.groupby("sequence_id")
    assert (by.length.cumsum() - rows.length == rows.offset).all() and by.length.sum().max() <= 256 and by.size().max() <= 4
    assert set(rows.doc_id) == set(range(11)) and rows[rows.doc_id == 7].length.tolist() == [1]
    assert packing.pack_documents(empty, path).count() == 0


def test_token_ids_beyond_the_remembered_words(monkeypatch):
    encoder = token_ids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 7)
    for text in ("one\r\n\r\ntwo \t three", "four\r\n\r\nfive \t six one"):  # only the words of the first are remembered
        assert encoder([text]) == [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_embeddings(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.1 * draw.standard_normal((20, 16)), base[:5], 2 * base[:5]]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [1.0, 2.0])]
    got = {r.vec_id: r for r in embeddings.link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    assert [got[k].n_links for k in range(len(unit))] == near.sum(1).tolist()
    assert got[60].component_id == 0 and all(got[k].n_links == 0 and got[k].kept for k in range(100, 105))


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/ b%", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "v", ""), (None, "w", "<p>é</p>"), (9, "x", "z" * 10_000)]
    packages = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    got = {r.page_id: r for r in archives.read_archives(packages, scratch).collect()}
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes, got[3].url) == ("revisit", 1, 9, "http://a/ b%")
    assert bytes(got[1].payload).decode() == "<p>é</p>" and got[5].refers_to == 2 and got[None].record_type == "response"
    assert got[9].payload_digest == base64.b32encode(hashlib.sha1(b"z" * 10_000).digest()).decode()
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as z:
        z.writestr("a", b"123")
    start, length = archives.package_members(plain, len(plain.getvalue()))["a"]
    assert plain.getvalue()[start : start + length] == b"123"


def test_urls(spark):
    pages = [(1, "http://freebets.test/en/1", "free words here"), (2, "HTTP://A.B.Org/x?y", None), (3, None, ""), (4, "nothing", ""), (5, "s://quiet.test", "quiet")]
    rules = [("org/", "allow"), ("b.org/x", "block")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert (got[2].host, got[2].path, got[2].rule, got[2].verdict) == ("a.b.org", "/x", "b.org/x", "block")
    assert (got[3].host, got[4].path, got[3].verdict, got[5].rule) == ("", "", "allow", None)
    assert urls.split_name("freebets", {"free": 5, "bets": 5}, 100) == ["free", "bets"]


def test_unwanted_hosts(spark):
    # Invented sites: no word of "cheap-win" is unwanted, but both keep company with unwanted words.
    hosts = [f"site{k % 40}.test" for k in range(2000)] + ["win-casino.test", "winpoker.test", "cheap-pills.test", "spam.test"] * 10
    pages = [(k, f"http://{host}/en/{k}.html", "win a lottery or read about this site") for k, host in enumerate([*hosts, "cheap-win.test", "lottery.test"])]
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), []).collect()
    assert {r.host for r in rows if r.verdict == "block"} == {"win-casino.test", "winpoker.test", "cheap-pills.test", "spam.test", "cheap-win.test"}
    allowed = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [], unwanted=(), companions=())
    assert allowed.where("verdict = 'block'").count() == 0


def test_pipeline_leaves_other_columns_alone(spark, texts, scratch):
    # Made-up documents whose own columns are named like results of the stages.
    own = "score string, kept string, n_words string, lang_pred string, contaminated int, n_removed string, `a.b` string, rest string"
    passage = "the passage that two documents share is longer than fifty bytes � é"
    rows = [(k, t, "en", None, "quality 7", "yes", "many", "x", 3, "y", "z", "r") for k, t in enumerate([*texts, f"� one {passage}", f"� two � {passage}"])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars long, {own}")
    spark.createDataFrame([("1", " ".join(texts[10].split()[:30]))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns, name
        path = f"{scratch}/{name}"
        found.write.parquet(path)
        docs = spark.read.parquet(path)
    left = {r.doc_id: r for r in docs.collect()}
    assert all(tuple(r)[4:] == rows[0][4:] for r in left.values())
    assert set(left) == {0, 3, 4, 8, 11, 12} and (left[12].text, left[12].n_chars) == ("� two �", 7)
    assert corpus_pipeline.packed(spark, docs, scratch).select("doc_id").distinct().count() == len(left)


def test_pipeline_keeps_documents_without_labels(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, unlabelled, "").collect()) == [0, 1, 2, 3, 4, 5, 8, 10]


def test_pipeline_keeps_one_of_repeated_rows(spark, docs):
    assert sorted(r.doc_id for r in corpus_pipeline.unique(spark, docs.union(docs), "").collect()) == [0, 3, 4, 6, 7, 8, 9, 10]
