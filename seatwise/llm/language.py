"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary naive Bayes classifier per bit, over hashed byte
trigrams, separates the languages whose codeword has a 1 there from the others. A text gets the
language whose codeword costs the least, each bit's loss weighted by how well its classifier
separates; two codewords at nearly the same cost mark the text as ambiguous.

Training reads every labelled text: tasks sum trigram shares per language, and only those sums
(languages x buckets, whatever the number of texts) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.batches import append_columns, slices

BUCKETS = 1 << 13
UNDETERMINED = "und"
#: Trigrams beyond this many add no more certainty: neighbouring trigrams are not independent.
EVIDENCE = 200
SMOOTHING = 1e-6

_LETTER = regex.compile(r"\p{L}")
#: Bytes as the classifiers see them: A-Z lower-cased, everything else of ASCII but letters a space.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How many of the text's byte trigrams fall in each bucket."""
    folded = b" " + b" ".join(text.encode("utf-8", "replace").translate(_FOLD).split()) + b" "
    b = np.frombuffer(folded, np.uint8).astype(np.uint32)
    mixed = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
    return np.bincount(mixed, minlength=BUCKETS)


def codewords(languages: int) -> np.ndarray:
    """A +1/-1 row per language: all distinct splits for up to six languages, else a fixed random code."""
    if languages <= 6:
        splits = np.arange(1, max(2, 1 << max(0, languages - 1)))
        return np.where((splits >> np.arange(languages)[:, None]) & 1, 1, -1)
    draw = np.random.default_rng(languages)
    bits = int(np.ceil(10 * np.log2(languages)))
    best = max((draw.choice([-1, 1], (languages, bits)) for _ in range(50)), key=lambda c: -np.max(c @ c.T - bits * np.eye(languages)))
    return best[:, np.abs(best.sum(0)) < languages]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits: log odds of bit 1
    reliability: np.ndarray  # bits

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous)."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        counts = trigram_counts(text)
        total = counts.sum()
        margins = counts @ self.weights * (min(total, EVIDENCE) / total)
        losses = np.logaddexp(0, -self.codes * margins) @ self.reliability
        likelihood = np.exp(losses.min() - losses)
        order = np.argsort(losses, kind="stable")
        score = float(likelihood[order[0]] / likelihood.sum())
        return self.languages[order[0]], score, len(order) > 1 and score < 0.6


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language. Without any, all texts are undetermined."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in slices(batches):
            for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                if _LETTER.search(text):
                    counts = trigram_counts(text)
                    total.setdefault(lang, np.zeros(BUCKETS))
                    total[lang] += counts / counts.sum()
        for lang, shares in total.items():
            used = np.flatnonzero(shares)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used.astype(np.int32), "share": shares[used]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    found = rows.mapInArrow(sums, "lang string, bucket int, share double").groupBy("lang", "bucket").agg(F.sum("share").alias("share")).toPandas()
    languages = sorted(found["lang"].unique())
    shares = np.zeros((len(languages), BUCKETS))
    shares[np.searchsorted(languages, found["lang"]), found["bucket"]] = found["share"]
    shares = shares / np.maximum(shares.sum(1, keepdims=True), 1e-300) + SMOOTHING
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    p1, p0 = (side.T @ shares / np.maximum(side.sum(0), 1)[:, None] for side in (ones, zeros))
    weights = np.log((p1 + SMOOTHING) / (p0 + SMOOTHING)).T
    apart = ((p1 - p0) * weights.T).sum(1)
    return LanguageModel(languages, codes, weights, apart / max(apart.sum(), 1e-300) * len(apart))


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` and ``ambiguous``, replacing columns of those names.

    A null text and one without any letter are ``und`` with score 0. Texts of any length are read whole.
    """
    def compute():
        def step(texts):
            return list(zip(*map(model.predict, texts), strict=True)) or [[], [], []]
        return step

    return append_columns(df, text_col, "lang_pred string, score double, ambiguous boolean", compute)
