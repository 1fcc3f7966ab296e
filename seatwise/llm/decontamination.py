"""Finding benchmark passages in a corpus with one Aho-Corasick automaton.

Items and documents are normalised alike: lower case, words of letters, digits and characters beyond
ASCII. A passage is a run of ``window`` item words. The automaton reads word numbers, not letters, and
knows only every few words a short block of each item, spaced so that each passage holds a whole
block: it grows with the item texts, not with all their passages. One scan of a document finds the
blocks; the passages around them are looked up by hash and compared word by word. Hits count in words,
and map back to character offsets of the original text.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.llm.batches import arrow_type, slices
from seatwise.llm.shingles import mixed

#: Bytes of item text in one index, which takes about 20 times that memory in each Python worker; a larger benchmark is searched in several passes.
AUTOMATON_BYTES = 16_000_000

#: A-Z lower-cased; ASCII other than letters and digits separates words.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


class PassageIndex:
    """All passages of some items: runs of ``window`` words, or the whole item if it has fewer."""

    def __init__(self, texts: list[str | None], window: int):
        import ahocorasick

        self.window, self.block = window, (window + 1) // 2
        self.step = window - self.block + 1  # of any ``step`` places in a row, one starts a block
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.short: dict[tuple[int, ...], int] = {}  # short items' words: their place in short_owners
        self.short_owners: list[set[int]] = []
        read, sizes = array("I"), np.zeros(len(texts), np.int64)  # words of the longer items, and how many each has
        for item, text in enumerate(texts):
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            if len(words) >= window:
                for at in range(0, len(words) - self.block + 1, self.step):
                    self.automaton.add_word(words[at : at + self.block], 0)
                read.extend(words)
                sizes[item] = len(words)
            elif words:
                if self.short.setdefault(words, len(self.short_owners)) == len(self.short_owners):
                    self.short_owners.append(set())
                self.short_owners[self.short[words]].add(item)
        self.words = np.array(read, np.uint32)
        owners = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
        starts = np.flatnonzero(np.arange(len(read)) + window <= np.repeat(np.cumsum(sizes), sizes)).astype(np.uint32)
        self._index_passages(starts, owners[starts])
        for words in self.short:
            self.automaton.add_word(words, len(words))  # found again by its words, as it may also be a block
        if len(self.automaton):
            self.automaton.make_automaton()

    def _index_passages(self, starts: np.ndarray, owners: np.ndarray) -> None:
        """Sorted hashes of the different passages, a place where each stands, and the items that hold it."""
        for seed in count():  # until different passages have different hashes
            self.factors = np.random.default_rng(seed).integers(0, 1 << 63, self.window, np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = self._hashed(self.words, starts)
            order = np.argsort(hashes, kind="stable").astype(np.uint32)
            hashes, starts, owners = hashes[order], starts[order], owners[order]
            new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
            if self._equal(self.words, starts[1:], starts[:-1])[~new[1:]].all():
                break
        self.hashes, self.places, self.owners = hashes[new], starts[new], owners
        self.owners_from = np.append(np.flatnonzero(new), len(owners)).astype(np.uint32)

    def _hashed(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for k, factor in enumerate(self.factors):
            total += mixed(words[starts + k].astype(np.uint64) * factor + np.uint64(k))
        return total

    def _equal(self, words: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
        same = np.ones(len(starts), bool)
        for k in range(self.window):
            same &= words[starts + k] == self.words[places + k]
        return same

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[int]]:
        """(number of words, which words are hit, places of the items found); nothing is marked without a hit."""
        number = self.numbers.get
        words = tuple(number(w, 0) for w in words_of(text))
        n, none = len(words), np.zeros(0, bool)
        met = np.array(list(self.automaton.iter(words)) if n and len(self.automaton) else [], np.int64).reshape(-1, 2)
        if not len(met):
            return n, none, set()
        edges, items = np.zeros(n + 1, np.int64), set()
        for end, size in met[met[:, 1] > 0]:
            edges[end + 1 - size] += 1
            edges[end + 1] -= 1
            items |= self.short_owners[self.short[words[end + 1 - size : end + 1]]]
        ends = met[(met[:, 1] == 0) | (met[:, 1] == self.block), 0]
        starts = np.unique(ends[:, None] - self.window + 1 + np.arange(self.step))
        starts = starts[(starts >= 0) & (starts <= n - self.window)]
        if len(starts) and len(self.hashes):
            read = np.array(words, np.uint32)
            hashes = self._hashed(read, starts)
            which = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            true = (self.hashes[which] == hashes) & self._equal(read, starts, self.places[which])
            np.add.at(edges, starts[true], 1)
            np.add.at(edges, starts[true] + self.window, -1)
            for k in np.unique(which[true]):
                items.update(self.owners[self.owners_from[k] : self.owners_from[k + 1]].tolist())
        hit = np.cumsum(edges[:-1]) > 0
        return n, hit if hit.any() else none, items


_built: dict[str, PassageIndex] = {}


def _index_of(key: str, items: Broadcast, window: int) -> PassageIndex:
    """The index of the broadcast items, built once per Python worker and kept until other items come."""
    if key not in _built:
        _built.clear()
        _built[key] = PassageIndex([text for _, text in items.value], window)
    return _built[key]


def _spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character spans of the original text that runs of hit words cover."""
    raw = np.frombuffer(text.encode("utf-8", "replace").translate(_FOLD), np.uint8)
    inside = np.concatenate([[False], raw != 32, [False]])
    starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80)])
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return [(int(characters[starts[a]]), int(characters[ends[b - 1]])) for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``n_items``, ``item_ids``, ``hit_spans`` and ``contaminated``.

    A word is hit if any occurrence of a window covers it. ``item_ids`` are distinct, as text, sorted;
    ``hit_spans`` are [start, end) character offsets. A null or empty text has no words; items that
    are null or without words match nothing; an item without an id marks words but is not listed.
    Columns of ``docs`` with one of these names are replaced; repeated rows each get their result. A
    benchmark too large for one automaton is searched part by part, each part adding its hits to a
    checkpoint of the last, so that a worker holds one automaton at a time.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body")).where(F.col("body").isNotNull())
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES
    new = T.StructType.fromDDL("n_words long, n_hit long, n_items long, item_ids array<string>, hit_spans array<struct<start:int,end:int>>, contaminated boolean")
    carry = "__hit_words"
    docs = docs.drop(*(c for c in docs.columns if c.lower() in {f.name.lower() for f in new}))
    text_at, names = docs.columns.index(text_col), docs.columns
    types = [arrow_type(f.dataType) for f in new]
    out = docs
    for k in range(parts):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("body"), F.lit(parts)) == k).distinct().collect()]
        ids, shared, key = [item for item, _ in rows], docs.sparkSession.sparkContext.broadcast(rows), uuid.uuid4().hex
        first, last = k == 0, k == parts - 1

        def run(batches: Iterator[pa.RecordBatch], ids=ids, shared=shared, key=key, first=first, last=last) -> Iterator[pa.RecordBatch]:
            index = _index_of(key, shared, window)
            for part in slices(batches):
                texts = part.column(text_at).to_pylist()
                earlier = [(b"", [])] * len(texts) if first else zip(part.column(len(names)).to_pylist(), part.column(len(names) + 1).to_pylist(), strict=True)
                made = []
                for text, (packed, listed) in zip(texts, earlier, strict=True):
                    n, hit, found = index.scan(text)
                    known = np.unpackbits(np.frombuffer(packed, np.uint8))[:n].astype(bool) if packed else hit
                    hit = known | hit if len(hit) else known
                    made.append((n, hit, sorted({ids[i] for i in found if ids[i] is not None} | set(listed))))
                if last:
                    columns = [[n for n, _, _ in made], [int(h.sum()) for _, h, _ in made], [len(i) for _, _, i in made], [i for _, _, i in made],
                               [[{"start": a, "end": b} for a, b in _spans(t, h)] if h.any() else [] for t, (_, h, _) in zip(texts, made, strict=True)],
                               [bool(h.any()) for _, h, _ in made]]
                    columns = [pa.array(c, kind) for c, kind in zip(columns, types, strict=True)]
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], *columns], names=[*names, *new.fieldNames()])
                else:
                    packed = pa.array([np.packbits(h).tobytes() if h.any() else b"" for _, h, _ in made], pa.binary())
                    listed = pa.array([i for _, _, i in made], pa.list_(pa.string()))
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], packed, listed], names=[*names, carry, "__items"])

        between = T.StructType.fromDDL(f"{carry} binary, __items array<string>")
        out = out.mapInArrow(run, T.StructType(docs.schema.fields + (new if last else between).fields))
        out = out if last else out.checkpoint()
    return out
