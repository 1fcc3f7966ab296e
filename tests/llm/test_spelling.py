"""Near words and their forms compared with all pairs; all words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from seatwise.llm.spelling import near_words, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts, times=10):
    rows = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if best and counts[best] >= times * n else None, len(others))
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return sorted((w, form or "", root(w), counts[w], k, counts.get(form, 0)) for w, (form, k) in rows.items())


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    found = {"".join(draw.choice("abé") for _ in range(draw.randint(7, 10))) for _ in range(500)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "z" * 3000, "z" * 2999 + "a", "z" * 2999}
    return {word: draw.choice([2, 3, 20, 200, 2500]) for word in sorted(found)}


@pytest.mark.parametrize("group_size", [100_000, 40])
def test_near_words_match_all_pairs(spark, words, group_size):
    got = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), group_size).collect()
    expected = {w: (k, min((-words[o], o) for o in words if near(w, o))) for w, *_, k, _ in plain(words) if k}
    assert {r.word: (r.n_near, (-r.form_n, r.form)) for r in got} == expected


def test_variants_of_texts(spark, words):
    texts = [" ".join([word.upper()] * n) if n < 50 else f"{word}-7," * n for word, n in words.items()] + [None, "", "short words", "oncehere", "😀Ébbbbbb ébbbbbb"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(run for t in texts for run in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(run) > 6)
    got = [(r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(docs).collect()]
    assert sorted(got) == plain({w: n for w, n in counts.items() if n > 1})
    assert spelling_variants(docs.where("text is null")).count() == 0
