"""Words that are probably misspellings: near words, and the common form that each belongs to.

Near words differ by one letter. If a word is halved, one half is free of the error, so the search
matches that half exactly and allows one error while it extends across the other. Both run on an
FM-index of the delimited vocabulary: a half is an interval of suffix ranks, and each further letter
narrows it. A search that starts at a word's end extends to the left; one that starts at its beginning
does the same on reversed words, so the index exists in both directions.

Spark deals the vocabulary out by halves: a word travels to the groups where its own halves, and those
of neighbours one letter longer, are looked up. Each group is an index of bounded size. If very many
words share a half, they are split over several groups and the searches visit each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of a word: A-Z and the letters of Western European languages.
LETTERS = r"[a-zÀ-ÿ]"
#: Words that one index holds, about.
GROUP = 100_000


class SuffixRanks:
    """FM-index of distinct words, each between two delimiters.

    The suffixes that start with a delimiter come first, in the order of the words, so a whole word
    has one suffix rank, which tells its place in that order.
    """

    def __init__(self, words: list[str]) -> None:
        self.letters, text = np.unique(self._points(words), return_inverse=True)  # the delimiter is the smallest
        n, size = len(text), len(self.letters)
        rank, reach, ranks = text.astype(np.int64), 1, 0
        while ranks < n:  # prefix doubling: order by the first 2, 4, 8... letters until all suffixes differ
            key = rank * (n + 1)
            key[: n - reach] += rank[reach:] + 1
            order = np.argsort(key)
            steps = np.append(0, np.cumsum(np.diff(key[order]) > 0))
            rank[order] = steps
            reach, ranks = 2 * reach, steps[-1] + 1
        self.size = n
        self.in_order = np.argsort(rank[np.flatnonzero(text == 0)[:-1]])
        # Where the suffixes with each first letter start; one letter more stands for those that no word has.
        self.first = np.searchsorted(text[order], np.arange(size + 1))
        before = np.full((n // 64 + 1) * 64, -1)
        before[:n] = text[order - 1]
        self.bits = np.stack([np.packbits(before == c, bitorder="little").view(np.uint64) for c in range(size + 1)])
        counts = np.bitwise_count(self.bits).astype(np.int64)
        self.counts = np.cumsum(counts, 1) - counts

    @staticmethod
    def _points(words: list[str]) -> np.ndarray:
        return np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32)

    def _moved(self, letter: np.ndarray, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.first[letter] + self.counts[letter, block] + np.bitwise_count(self.bits[letter, block] & below)

    def _extended(self, searches: np.ndarray, letter: np.ndarray | int) -> np.ndarray:
        """The searches (word, letters left, low, high) whose string still occurs with ``letter`` in front."""
        letter = np.broadcast_to(letter, searches.shape[1])
        word, left, low, high = searches
        moved = np.stack([word, left - 1, self._moved(letter, low), self._moved(letter, high)])
        return moved[:, moved[3] > moved[2]]

    def near(self, words: list[str], exact: np.ndarray, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ``words`` and of index words that differ by one letter before the last ``exact`` ones.

        The index word has a later letter somewhere, or lacks one. So each pair of a vocabulary is found
        from one side only. Of equal letters in a row, the first is lacking (the last of ``backwards`` words).
        """
        points = self._points(words)
        ends = np.flatnonzero(points == 0)
        smaller = np.searchsorted(self.letters, points, "right") - 1
        letters = np.where(self.letters[smaller] == points, smaller, len(self.letters))
        lengths = np.diff(ends) - 1
        clean = np.stack([np.arange(len(words)), lengths, np.zeros(len(words), np.int64), np.full(len(words), self.first[1])])
        wrong, found = clean[:, :0], []
        while clean.size or wrong.size:
            found.append(self._extended(wrong[:, wrong[1] == 0], 0))
            wrong, clean = wrong[:, wrong[1] > 0], clean[:, clean[1] > 0]
            moved = [self._extended(wrong, letters[ends[wrong[0]] + wrong[1]])]
            at = ends[clean[0]] + clean[1]
            free = lengths[clean[0]] - clean[1] >= exact[clean[0]]
            lacking = clean[:, free & (points[at + 1 if backwards else at - 1] != points[at])]
            moved.append(lacking - np.array([[0], [1], [0], [0]]))
            moved.extend(self._extended(clean[:, free & (smaller[at] < other)], other) for other in range(1, len(self.letters)))
            clean, wrong = self._extended(clean, letters[at]), np.concatenate(moved, 1)
        pairs = np.concatenate([np.zeros((4, 0), np.int64), *found], 1)
        return pairs[0], self.in_order[pairs[2] - 1]


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 7) -> DataFrame:
    """(word, n): how often each unbroken run of at least ``letters`` letters occurs; only A-Z are lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = F.regexp_extract_all(F.translate(text_col, upper, lower), F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _dealt(words: DataFrame, group_size: int) -> DataFrame:
    """(side, group, word, n, exact, held): the words of each index and those to search in it.

    ``held`` words are in the index; those with ``exact`` are searched, with so many letters at the end
    matched exactly. On side ``start`` words are read backwards. A half that more than ``group_size``
    words share is split into parts, and each part is searched by the words of every part.
    """
    length, half = F.length("word"), F.expr("length(word) div 2")
    longer = F.expr("(length(word) + 1) div 2")  # the first half of a neighbour that is one letter longer
    backwards = F.reverse("word")
    place = lambda side, text, size, exact: F.struct(F.lit(side).alias("side"), F.right(text, size).alias("half"), exact.cast("int").alias("exact"))
    places = F.array(
        place("end", F.col("word"), length - half, length - half),
        place("start", backwards, half, half),
        F.when(longer == half, place("end", F.col("word"), length + 1 - longer, F.lit(None))).otherwise(place("start", backwards, longer, F.lit(None))),
    )
    rows = words.select("word", "n", F.explode(places).alias("place")).select("word", "n", "place.*")
    sizes = rows.groupBy("side", "half").agg(F.count("*").alias("size")).where(F.col("size") > group_size)
    rows = rows.join(sizes, ["side", "half"], "left").withColumn("parts", F.ceil(F.coalesce("size", F.lit(1)) / group_size).cast("int"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    meet = lambda index, search: F.struct(index.alias("index"), search.alias("search"))
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    visits = F.when(F.col("exact").isNotNull(), F.transform(parts, lambda k: meet(k, F.col("own")))).otherwise(F.array())
    rows = rows.withColumn("visit", F.explode(F.array_union(F.transform(parts, lambda k: meet(F.col("own"), k)), visits)))
    groups = F.lit(1 + 2 * words.count() // group_size)
    group = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("half"), groups).cast("string")).otherwise(F.concat_ws("/", "half", "visit.index", "visit.search"))
    exact = F.when(F.col("visit.search") == F.col("own"), F.col("exact"))
    return rows.select("side", group.alias("group"), "word", "n", exact.alias("exact"), (F.col("visit.index") == F.col("own")).alias("held"))


def near_words(words: DataFrame, group_size: int = GROUP) -> DataFrame:
    """(word, n_near, form_n, form) for each word of ``words`` (word, n) that has a near word: how many, and the most frequent.

    Words are distinct. Ties go to the smallest word in code-point order.
    """
    def search(part: pd.DataFrame) -> pd.DataFrame:
        backwards = part["side"].iloc[0] == "start"
        turned = lambda words: [word[::-1] for word in words] if backwards else list(words)
        vocabulary = part.drop_duplicates("word").sort_values(["n", "word"], ascending=[False, True])
        number = pd.Series(np.arange(len(vocabulary)), vocabulary["word"])
        held, asked = part.loc[part["held"], "word"].unique(), part[part["exact"].notna()]
        one, other = SuffixRanks(turned(held)).near(turned(asked["word"]), asked["exact"].to_numpy(np.int64), backwards)
        one, other = number[asked["word"].iloc[one]].to_numpy(), number[held[other]].to_numpy()
        pairs = pd.DataFrame({"word": np.append(one, other), "near": np.append(other, one)})
        found = pairs.groupby("word")["near"].agg(["size", "min"])  # the smallest number is the best form
        word, form = vocabulary["word"].iloc[found.index], vocabulary.iloc[found["min"]]
        return pd.DataFrame({"word": word.to_numpy(), "n_near": found["size"].to_numpy(), "form_n": form["n"].to_numpy(), "form": form["word"].to_numpy()})

    found = _dealt(words, group_size).groupBy("side", "group").applyInPandas(search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the last form reached. Every round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not reached.join(onward, "root", "left_semi").limit(1).count():
            return reached
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = 7, occurrences: int = 2, times: int = 10, group_size: int = GROUP) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``letters`` letters or more that occurs ``occurrences`` times.

    ``n`` counts the word, ``n_near`` the words that differ from it by one inserted, deleted or replaced
    letter. The most frequent of these is its form if it occurs ``times`` as often or more; ``root``
    follows the forms to the last one. Null texts hold no words, repeated rows count as often as they
    come, and other columns are not read.
    """
    words = count_words(docs, text_col, letters).where(F.col("n") >= occurrences).checkpoint()
    near = words.join(near_words(words, group_size), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    near = near.select("word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")).checkpoint()
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
