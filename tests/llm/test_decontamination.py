"""Benchmark passages compared with a plain search, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from seatwise.llm import decontamination, queries
from seatwise.llm.decontamination import PassageIndex, words_of


def plain_search(text, items, window):
    """(words, places of hit words, places of the items found), by comparing every passage with every place."""
    words, hit, found = words_of(text), set(), set()
    for k, item in enumerate(map(words_of, items)):
        size = min(window, len(item))
        passages = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in passages:
                hit |= set(range(i, i + size))
                found.add(k)
    return len(words), hit, found


@pytest.mark.parametrize("window", [1, 2, 3, 4, 10])
def test_index_finds_what_a_plain_search_finds(window):
    draw = random.Random(window)
    text = lambda letters, most: " ".join(draw.choice(letters) for _ in range(draw.randint(0, most)))
    for letters in ["abc", "abcdefghij"] * 15:
        items = [text(letters, 20) for _ in range(draw.randint(0, 8))] + [None, "?"]
        index = PassageIndex(items, window)
        for doc in [text(letters, 60) for _ in range(15)] + [None, "", "unknown words"]:
            n, hit, found = index.scan(doc)
            assert (n, set(np.flatnonzero(hit).tolist()), found) == plain_search(doc, items, window)


@pytest.mark.parametrize("most_bytes", [16_000_000, 400])  # one pass, several passes
def test_documents_with_passages(spark, scratch, monkeypatch, most_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", most_bytes)
    draw = random.Random(4)
    text = lambda most: "".join(draw.choice(["un", "Deux", "tres", "четыре", "5"]) + draw.choice([" ", ", ", "\n"]) for _ in range(draw.randint(0, most)))
    items = [text(14) for _ in range(40)] + [None, "", "..."]
    docs = [text(3 * k) for k in range(60)] + [None, "", "un", *items]
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(f"q{k}", t) for k, t in enumerate(items)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_passages(spark, scratch).collect()}
    assert len(got) == len(docs)
    for k, doc in enumerate(docs):
        n, hit, found = plain_search(doc, items, 10)
        names = ",".join(sorted(f"q{i}" for i in found))
        assert got[k] == (n, len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    assert 0 < sum(found[-1] for found in got.values()) < len(docs)
