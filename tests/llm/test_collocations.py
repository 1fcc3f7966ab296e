"""Phrases and their scores compared with a plain count; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from seatwise.llm import collocations as c

DOCS = "doc_id long, text string, lang string, phrase string, n string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["New", "york", "city", "is", "a", "big", "é", " x", "a"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " new york city "]) for _ in range(draw.randint(0, 60)))
    return [(k, text(), draw.choice(["en", "fr", None, "und"]), "x", None) for k in range(300)] + [(300, None, "en", "", ""), (301, "", None, "", ""), (302, "a " * 9000, "de", "", ""), (303, "solo", "la", "", "")]


def plain(rows, support, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= support and len(p) > 2}
    found = {}
    for (lang, *words), a in frequent.items():
        inside = lambda other: any(other[i : i + len(words)] == words for i in range(len(other) - len(words) + 1))
        if any(other == lang and len(longer) > len(words) and inside(longer) and more >= a for (other, *longer), more in frequent.items()):
            continue
        cut = min((1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words)))
        l, r = counts[lang, *words[: cut[1]]], counts[lang, *words[cut[1] :]]
        found.setdefault(lang, []).append((-cut[0], -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, all_ in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(all_)[:top], 1))


@pytest.mark.parametrize("shard", [c.SHARD, 3000])
def test_collocations_match_a_plain_count(spark, rows, shard):
    for support, parts in ((7, 3), (40, 1)):
        got = c.collocations(spark.createDataFrame(rows, DOCS).repartition(parts), support=support, top=50, shard_bytes=shard)
        assert sorted(tuple(r) for r in got.collect()) == plain(rows, support, 50)
    assert got.count() > 20


def test_rare_words_are_left_out_of_longer_phrases(spark):
    texts = spark.createDataFrame([("en", f"of the w{k} of the", 20) for k in range(500)], "lang string, text string, n_bytes long").repartition(4)
    field = c._bit_field(spark.createDataFrame([("en", "of"), ("en", "the")], "lang string, phrase string"), 1, c.SHARD)
    counted = c._counted(texts, 2, field, 1000).collect()
    assert {row["phrase"] for row in counted} == {"of the"} and sum(row["n"] for row in counted) == 1000


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert c.collocations(spark.createDataFrame([(1, None, None, "", "")], DOCS)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000
    rows = [("en", None, 0, 10**13), ("en", "a", 1, big), ("en", "b", 1, big), ("en", "a b", 2, big - 1)]
    monkeypatch.setattr(c, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, length int, n long"))
    assert c.collocations(None).first()["score"] == 1000 * (big - 1) * 10**13 // big**2
