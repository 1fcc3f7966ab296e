"""Token counts by greedy longest match, without building the tokens.

A trie over the vocabulary has, at each node, a failure link to the node where matching goes on once
the longest tokens at the start of the node's string are popped, and how many tokens that pops. One
step per byte of a word then gives the number of its tokens in linear time. A word seen before is
looked up.
"""

from __future__ import annotations

import base64
from collections import deque
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame

from seatwise.llm.batches import append_columns

#: How texts are split into words before matching: contractions, letters, digits, symbols and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 400_000


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: base64 text and rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass
class LongestMatch:
    steps: dict[int, int]  # node * 256 + byte -> node
    failure: list[int]  # -1: no token fits
    popped: list[int]
    rest: list[int]  # tokens of a node's whole string; -1: it can't be split

    @classmethod
    def build(cls, vocabulary: list[bytes]) -> LongestMatch:
        steps: dict[int, int] = {}
        ends, parents = [False], [(0, 0)]
        for token in vocabulary:
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in steps:
                    steps[key] = len(ends)
                    ends.append(False)
                    parents.append((node, byte))
                node = steps[key]
            ends[node] = node != 0
        children: list[list[int]] = [[] for _ in ends]
        for node in range(1, len(ends)):
            children[parents[node][0]].append(node)
        failure, popped, rest = [-1] * len(ends), [0] * len(ends), [0] * len(ends)
        queue = deque(children[0])
        while queue:  # by depth: failure links lead to shorter strings
            node = queue.popleft()
            queue.extend(children[node])
            above, byte = parents[node]
            if ends[node]:
                failure[node], popped[node] = 0, 1
            else:
                at, count = failure[above], popped[above]
                while at >= 0 and (at << 8 | byte) not in steps:
                    count += popped[at]
                    at = failure[at]
                if at >= 0:
                    failure[node], popped[node] = steps[at << 8 | byte], count
            at = failure[node]
            rest[node] = -1 if at < 0 or rest[at] < 0 else popped[node] + rest[at]
        return cls(steps, failure, popped, rest)

    def count(self, word: bytes) -> int:
        """Tokens of the word; one that the vocabulary can't spell is a single unknown token."""
        steps, node, tokens = self.steps, 0, 0
        for byte in word:
            while (after := steps.get(node << 8 | byte)) is None:
                if node == 0 or self.failure[node] < 0:
                    return 1
                tokens += self.popped[node]
                node = self.failure[node]
            node = after
        return tokens + self.rest[node] if self.rest[node] >= 0 else 1


class _Counts(dict):
    """Tokens by word, filled as words come."""

    def __init__(self, automaton: LongestMatch):
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        n = self.automaton.count(word.encode("utf-8", "replace"))
        if len(self) < REMEMBERED_WORDS:
            self[word] = n
        return n


def count_tokens(df: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``n_words`` and ``n_tokens`` of each whole text; a null or empty text has none."""
    automaton = LongestMatch.build(read_vocabulary(vocabulary_path))

    def compute():
        counts, split = _Counts(automaton), regex.compile(WORDS).findall

        def step(texts):
            words = [split(t) if t else [] for t in texts]
            return [[len(w) for w in words], [sum(map(counts.__getitem__, w)) for w in words]]
        return step

    return append_columns(df, text_col, "n_words long, n_tokens long", compute)
