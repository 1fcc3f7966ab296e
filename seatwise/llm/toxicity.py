"""Toxicity by a weighted grammar over clauses.

Small transducers read a clause from left to right. Insults and threats put out matches; those for targets
(who is addressed), reported speech and negation mark the matches beside them. Composed, they read a whole
clause at once and turn it into matches of eight kinds: an insult or threat alone, aimed at someone,
reported as someone else's words, or negated. Each kind has a weight, and a text's score is the logistic
function of its matches. Which words insult is learned from labelled texts, as whole words and as stems.
The weights start from values that rank the kinds, and labelled texts move those that they have examples of.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.batches import append_columns, slices
from seatwise.llm.shingles import shingle_set

#: Words that aim a clause at someone, turn it around, report it or threaten, in four languages.
TARGETS = frozenset("you your yours u them him her du dich dir ihr euch tu te toi vous usted ustedes ti".split())
NEGATIONS = frozenset("not no never nobody isn't aren't wasn't don't nicht kein keine nie pas jamais ne nunca jamás".split())
REPORTS = frozenset("said says say called calls wrote quote quoted reported sagte nannte dit disait appelé dijo llamó".split())
THREATS = frozenset("kill hurt destroy beat shoot stab burn töten umbringen schlagen tuer frapper matar golpear".split())

#: Length of the stems that stand for all their endings.
STEMS = (4, 5, 6)
#: Terms that the learned list holds at most, the strongest first; it travels to every task.
MAX_TERMS = 50_000
#: Labelled texts that a model is fitted to at most, drawn by a hash of their ids.
SAMPLE = 20_000
#: What can be said of a match; a later mark outweighs an earlier one.
MARKS = ("plain", "aimed", "reported", "negated")
KINDS = (*(f"{mark} insult" for mark in MARKS), *(f"{mark} threat" for mark in MARKS))
#: Strength of a threatening verb, like that of a clear insult.
THREAT = 6.0


@dataclass(frozen=True)
class Marker:
    """A transducer that marks what follows one of its words in the clause, and the threats before it.

    Verbs can have their object, their negation or the speaker behind them. ``insults_before`` says whether
    that is so for insults too.
    """

    words: frozenset[str]
    mark: int
    insults_before: bool


def composed(markers: list[Marker]) -> dict[str, tuple[tuple[int, ...], tuple[int, ...]]]:
    """One transducer for all: for each word, the next state of the clause, and where matches already read move among ``KINDS``."""
    steps = {}
    for marker in markers:
        marked = tuple(max(state, marker.mark) for state in range(len(MARKS)))
        insults = marked if marker.insults_before else tuple(range(len(MARKS)))
        steps |= dict.fromkeys(marker.words, (marked, (*insults, *(len(MARKS) + state for state in marked))))
    return steps


_STEPS = composed([Marker(TARGETS, 1, True), Marker(REPORTS, 2, True), Marker(NEGATIONS, 3, False)])
_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def terms_of(words: set[str]) -> set[str]:
    """The words, and their stems marked by a trailing hyphen."""
    return words | {w[:n] + "-" for w in words for n in STEMS if len(w) > n}


@dataclass
class ToxicityModel:
    insults: dict[str, float] = field(default_factory=dict)  # term -> log odds
    weights: tuple[float, ...] = (2.5, 3.0, 0.5, 0.3, 0.8, 4.0, 0.5, 0.0)
    bias: float = -4.0

    def strength(self, word: str) -> float:
        """Log odds of the word itself or of its strongest stem; 0 if it is no insult."""
        found = self.insults
        return max(found.get(word, 0.0), *(found.get(word[:n] + "-", 0.0) for n in STEMS if len(word) > n), 0.0)

    def matches(self, text: str | None) -> np.ndarray:
        """Summed strength of each kind of match over the clauses of a text."""
        total = np.zeros(len(KINDS))
        lowered = (text or "").lower()
        known = {w: s for w in set(_WORD.findall(lowered)) if (s := self.strength(w)) > 0 or w in THREATS}
        if not known:
            return total
        for clause in _CLAUSE.split(lowered):
            words = _WORD.findall(clause)
            if known.keys().isdisjoint(words):
                continue
            state, found = 0, [0.0] * len(KINDS)
            for word in words:
                if word in _STEPS:
                    following, moves = _STEPS[word]
                    state, before, found = following[state], found, [0.0] * len(KINDS)
                    for kind, strength in zip(moves, before, strict=True):
                        found[kind] += strength
                if word in known:
                    threat = known[word] == 0
                    found[len(MARKS) * threat + state] += THREAT if threat else known[word]
            total += found
        return total

    def features(self, text: str | None) -> np.ndarray:
        return np.log1p(self.matches(text))

    def score(self, text: str | None) -> float:
        z = float(self.features(text) @ np.array(self.weights)) + self.bias
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from texts of ``docs`` whose id has a label of 0 or 1 in ``labels``, ``sample`` of them at most.

    Copies and most near copies of a text count once. Terms are counted on the executors; at most
    ``MAX_TERMS`` of them and eight numbers per text of the sample reach the driver.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(sample)  # few enough to broadcast
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(drawn), "id").select("text", "toxic")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            least = [int(s.min() >> np.uint64(1)) if len(s := shingle_set(t)) else 0 for t in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least, pa.int64())], names=["text", "toxic", "key"])

    rows = found.mapInArrow(keyed, "text string, toxic int, key long").dropDuplicates(["key"]).drop("key").checkpoint()
    texts = dict(rows.groupBy("toxic").count().collect())
    if len(texts) < 2:
        return ToxicityModel(bias=4.0 if 1 in texts else -4.0)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            count: dict[str, list[int]] = {}
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                for term in terms_of(set(_WORD.findall(text.lower()))):
                    count.setdefault(term, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(count)), *(pa.array([c[k] for c in count.values()], pa.int64()) for k in (0, 1))], names=["term", "clean", "toxic"])

    counted = rows.mapInArrow(terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (texts[1] + 1)) - F.log((F.col("clean") + 0.5) / (texts[0] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))  # of the log odds
    strong = counted.withColumn("odds", odds).where((F.col("odds") > 3) & (F.col("odds") > 3 * error)).orderBy(F.desc("odds"), "term").limit(MAX_TERMS)
    model = ToxicityModel({r.term: r.odds for r in strong.collect()})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array([model.features(t).tolist() for t in part.column(0).to_pylist()])], names=["toxic", "x"])

    data = rows.mapInArrow(features, "toxic int, x array<double>").toPandas()  # SAMPLE rows at most
    x = np.column_stack([np.array(data["x"].tolist()), np.ones(len(data))])
    theta = fit_logistic(x, data["toxic"].to_numpy(float), np.array([*model.weights, model.bias]))
    model.weights, model.bias = tuple(theta[:-1]), float(theta[-1])
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Newton steps, halved until the loss falls; weights that the data don't need to move stay at their start."""
    start = theta
    loss = lambda w: np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + (w - start) @ (w - start) / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(theta)), x.T @ (y - p) - (theta - start))
        while loss(theta + step) > loss(theta) and np.abs(step).max() > 1e-6:
            step = step / 2
        theta = theta + step
        if np.abs(step).max() < 1e-4:
            break
    return theta


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5), replacing columns of those names.

    Texts are read whole; one that is null, empty or without a match gets the lowest score.
    """
    def compute():
        def step(texts):
            scores = [model.score(t) for t in texts]
            return [scores, [int(s >= 0.5) for s in scores]]
        return step

    return append_columns(df, text_col, "score double, predicted int", compute)
