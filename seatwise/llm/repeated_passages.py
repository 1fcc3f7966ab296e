"""Cutting passages that an earlier document already holds, by distributed prefix doubling.

A string of ``length`` bytes is repeated if it also starts in a document with a smaller id. Ranks of
strings stand for the strings: the rank of 2k bytes comes from the ranks of their two halves, from
single bytes up to ``length``. Spark brings equal ranks together at two of these offsets:

1. *24 bytes.* Of the strings that start within reach of each other, only the one with the smallest
   rank is sent, with a rank for the whole stretch of text around it. A rank that is unique ends there. If
   a smaller document has the same stretch, all of it is repeated. If the 24 bytes meet different
   stretches elsewhere, the stretch goes to the next round.
2. *``length`` bytes.* The remaining stretches are ranked string by string.

Ranks travel packed, many per row. A task settles what repeats among its own documents before it
sends anything, so that a passage of very many documents reaches the others once per task and slice.
Ranks are 64-bit hashes, compared in full: two different strings or stretches count as equal with a
probability of 1 in 2^64, also where very many stretches share their 24 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.batches import shuffles_removed, slices
from seatwise.llm.shingles import mixed

CORE = 24
#: Bytes of text ranked at a time, and bytes of text whose ranks meet in one task.
CHUNK, BUCKET = 1 << 21, 16 << 20
_POSITION = np.uint64((1 << 22) - 1)
_LETTERS = np.random.default_rng(23).integers(0, 1 << 64, 256, np.uint64)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rank of two neighbouring strings together."""
    h = left * _LEFT + right
    h ^= h >> np.uint64(32)
    h *= _RIGHT
    return h


def _doubled(ranks: np.ndarray, offset: int) -> np.ndarray:
    return _pair(ranks[: max(0, len(ranks) - offset)], ranks[offset:])


def _ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the 16 and of the 32 bytes from each position."""
    ranks = _LETTERS[data]
    for offset in (1, 2, 4, 8):
        ranks = _doubled(ranks, offset)
    return ranks, _doubled(ranks, 16)


def _stretches(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first start, number of starts, rank of the core, rank of the stretch) for each run of starts with one core."""
    half, whole = _ranks(data)
    core = _doubled(half, CORE - 16)
    reach = length - CORE + 1
    least, span = (core & ~_POSITION) | np.arange(len(core), dtype=np.uint64), 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < reach:
        least = np.minimum(least[: len(least) - (reach - span)], least[reach - span :])
    starts = np.flatnonzero(valid[: len(least)])
    at = (least[starts] & _POSITION).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, count = starts[new], np.diff(np.append(new, len(starts)))
    last = first + count + length - 1 - 32
    rank = _pair(whole[first], whole[last]) + count.astype(np.uint64)
    for k in range(1, 1 + (2 * length - CORE) // 32):  # enough strings of 32 bytes to cover the stretch
        rank = _pair(rank, whole[np.minimum(first + 32 * k, last)])
    return first, count, mixed(core[at[new]]), rank


def _planes(values: np.ndarray) -> bytes:
    """Integers with their bytes sorted by place: those that are mostly zero compress away."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _edges(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins, and the end."""
    changes = np.zeros(max(0, len(keys[0]) - 1), bool)
    for key in keys:
        changes |= key[1:] != key[:-1]
    return np.flatnonzero(np.concatenate([[len(keys[0]) > 0], changes, [True]]))


def _packed(owner: np.ndarray, ids: np.ndarray, marks: np.ndarray, start: np.ndarray, count: np.ndarray, core: np.ndarray, key: np.ndarray, bucket: np.ndarray) -> Iterator[dict]:
    """Rows (bucket, ids, entries) after marking what a smaller id among the same entries has."""
    order = np.lexsort((ids[owner], key, bucket))
    same = np.concatenate([[False], (key[order][1:] == key[order][:-1]) & (bucket[order][1:] == bucket[order][:-1])])
    least = ids[owner[order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]]]
    settled = np.zeros(len(order), bool)
    settled[order] = ids[owner[order]] > least
    # What is settled needs no comparison and is dealt evenly.
    bucket = np.where(settled, np.arange(len(bucket)) % (bucket.max(initial=0) + 1), bucket)
    order = np.lexsort((owner, bucket))
    edges = _edges(bucket[order])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own = order[a:b]
        owners, sizes = np.unique(owner[own], return_counts=True)
        parts = [np.where(settled[own], np.uint64(0), key[own]), np.where(settled[own], np.uint32(0), core[own]), (count[own] | settled[own] << 7).astype(np.uint8)]
        yield {"bucket": int(bucket[own[0]]), "ids": ids[owners].tobytes() + np.stack([marks[owners], sizes]).astype(np.int32).tobytes(), "entries": b"".join(p.tobytes() for p in parts) + _planes(np.diff(start[own], prepend=0))}


def _unpacked(ids: bytes, entries: bytes) -> tuple[np.ndarray, ...]:
    n = len(ids) // 16
    who, (marks, sizes) = np.frombuffer(ids, np.int64, n), np.frombuffer(ids, np.int32, 2 * n, 8 * n).reshape(2, -1)
    n = len(entries) // 21
    core, key = np.frombuffer(entries, np.uint32, n, 8 * n), np.frombuffer(entries, np.uint64, n)
    return np.repeat(who, sizes), np.repeat(marks, sizes), np.cumsum(_from_planes(entries[13 * n :])), np.frombuffer(entries, np.uint8, n, 12 * n), core, key


def _settle(by_core: bool, buckets: int):
    """Spans of each document that a smaller one has (even codes), or that need the next round (odd codes)."""
    def settle(part: pd.DataFrame) -> pd.DataFrame:
        ids, marks, start, count, core, key = map(np.concatenate, zip(*map(_unpacked, part["ids"], part["entries"]), strict=True))
        known, count = count > 127, (count & 127).astype(np.int64)
        open_ = np.flatnonzero(~known)
        order = open_[np.lexsort((ids[open_], key[open_], core[open_]))]
        c, k, who = core[order], key[order], ids[order]
        new = np.concatenate([[True], c[1:] != c[:-1]])[: len(k)]
        first = np.concatenate([[True], new[1:] | (k[1:] != k[:-1])])[: len(k)]
        repeated = who > who[np.flatnonzero(first)][np.cumsum(first) - 1] if len(k) else np.zeros(0, bool)
        next_round = np.zeros(len(k), bool)
        if by_core and len(k):
            group, at = np.cumsum(new) - 1, np.flatnonzero(new)
            least, most = np.minimum.reduceat(who, at), np.maximum.reduceat(np.where(repeated, np.iinfo(np.int64).min, who), at)
            next_round = ~repeated & (np.add.reduceat(first.astype(np.int64), at) > 1)[group] & (least < most)[group]
        chosen = np.concatenate([np.flatnonzero(known), order[repeated], order[next_round]])
        code = (start[chosen] << 8) | (count[chosen] << 1)
        code[len(code) - int(next_round.sum()) :] |= 1
        # Spans go back to their documents by way of as many tasks as there are buckets.
        home = (mixed(ids[chosen].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((marks[chosen], ids[chosen], home))
        home, who, mark, code = home[order], ids[chosen][order], marks[chosen][order], code[order]
        edges = _edges(home)
        made = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            runs = _edges(who[a:b], mark[a:b])
            heads = a + runs[:-1]
            made.append((int(home[a]), who[heads].tobytes() + np.stack([mark[heads], np.diff(runs)]).astype(np.int32).tobytes(), _planes(code[a:b])))
        return pd.DataFrame(made, columns=["home", "ids", "spans"])

    return settle


def _by_document(part: pd.DataFrame) -> pd.DataFrame:
    """One row per document with all its spans."""
    who, marks = [], []
    for packed in part["ids"]:
        n = len(packed) // 16
        mark, sizes = np.frombuffer(packed, np.int32, 2 * n, 8 * n).reshape(2, -1)
        who.append(np.repeat(np.frombuffer(packed, np.int64, n), sizes))
        marks.append(np.repeat(mark, sizes))
    who, marks, code = map(np.concatenate, (who, marks, [*map(_from_planes, part["spans"])]))
    order = np.lexsort((marks, who))
    who, marks, code = who[order], marks[order], code[order]
    edges = _edges(who, marks)
    return pd.DataFrame({"__id": who[edges[:-1]], "__mark": marks[edges[:-1]], "spans": [code[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]})


def _codes(spans: bytes | None) -> np.ndarray:
    return np.frombuffer(spans or b"", np.int64)


def cut_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes).

    Each byte inside a string of ``length`` UTF-8 bytes (33 to 100) that also starts in a document
    with a smaller id is removed; what is repeated is judged on the input. Texts that are null, empty or shorter than
    ``length`` stay as they are, and so do rows without an id. Rows that share an id are compared
    with smaller ids only. Ids are integers. Columns of ``docs`` with one of the new names are replaced.
    """
    if not 33 <= length <= 100:
        raise ValueError("length must be from 33 to 100 bytes")
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("n_bytes", "n_removed", "n_spans", "kept")))
    named = docs.withColumns({"__id": F.col(id_col).cast("long"), "__mark": F.hash(text_col)})
    known = named.where("__id is not null")
    names = docs.columns
    index = names.index(text_col)
    buckets = 1 + int((known.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BUCKET)
    schema = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("entries", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First round: pieces of documents, a chunk at a time."""
        held, size = [], 0

        def ranked() -> pa.RecordBatch:
            data = np.frombuffer(b"".join(piece for *_, piece in held), np.uint8)
            sizes = np.array([len(piece) for *_, piece in held])
            ids, marks, offsets = (np.array([h[k] for h in held], np.int64) for k in range(3))
            begins = np.cumsum(sizes) - sizes
            piece_of = np.repeat(np.arange(len(held)), sizes)
            valid = np.arange(len(data)) <= (begins + sizes - length)[piece_of]
            start, count, core, rank = _stretches(data, valid, length)
            owner = piece_of[start]
            bucket = ((core & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
            return pa.RecordBatch.from_pylist(list(_packed(owner, ids, marks, start - begins[owner] + offsets[owner], count, (core >> np.uint64(32)).astype(np.uint32), rank, bucket)), schema)

        for part in slices(batches):
            for who, mark, text in zip(*(part.column(k).to_pylist() for k in range(3)), strict=True):
                data = (text or "").encode("utf-8", "replace")
                for at in range(0, len(data) - length + 1, CHUNK // 2):
                    piece = data[at : at + CHUNK // 2 + length - 1]
                    held.append((who, mark, at, piece))
                    size += len(piece)
                    if size >= CHUNK // 2:
                        yield ranked()
                        held, size = [], 0
        if held:
            yield ranked()

    def send_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Second round: every string of the stretches that are still open."""
        for part in slices(batches, 64):
            who, start, key = [], [], []
            ids, marks = (part.column(k).to_numpy(zero_copy_only=False) for k in ("__id", "__mark"))
            for row, (text, spans) in enumerate(zip(part.column(index).to_pylist(), part.column("__spans").to_pylist(), strict=True)):
                codes = _codes(spans)
                codes = codes[codes & 1 == 1]
                if len(codes):
                    data, n = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), codes >> 1 & 127
                    at = np.repeat((codes >> 8) - np.cumsum(n) + n, n) + np.arange(n.sum())
                    for a in range(0, len(data), CHUNK):  # positions by chunk, for very long texts
                        own = at[(at >= a) & (at < a + CHUNK)]
                        if len(own):
                            whole = _ranks(data[a : a + CHUNK + length])[1]
                            who.append(np.full(len(own), row))
                            start.append(own)
                            key.append(mixed(_pair(whole[own - a], whole[own - a + length - 32]) if length <= 64 else _pair(_pair(whole[own - a], whole[own - a + 32]), _pair(whole[own - a + length - 64], whole[own - a + length - 32]))))
            if who:
                who, start, key = map(np.concatenate, (who, start, key))
                bucket = (key % np.uint64(buckets)).astype(np.int64)
                yield pa.RecordBatch.from_pylist(list(_packed(who, ids, marks, start, np.ones(len(who), np.int64), np.zeros(len(who), np.uint32), key, bucket)), schema)

    packed = "bucket long, ids binary, entries binary"

    def settled(sent: DataFrame, by_core: bool, name: str) -> DataFrame:
        spans = sent.groupBy("bucket").applyInPandas(_settle(by_core, buckets), "home long, ids binary, spans binary")
        return spans.groupBy("home").applyInPandas(_by_document, "__id long, __mark int, spans binary").withColumnRenamed("spans", name)

    with shuffles_removed(docs.sparkSession):
        first = settled(known.select("__id", "__mark", text_col).mapInArrow(send, packed), True, "__spans").checkpoint()
    # Both joins read the same columns, so that Spark shuffles the texts once.
    opened = known.join(first, ["__id", "__mark"]).select(*known.columns, "__spans")
    second = settled(opened.mapInArrow(send_again, packed), False, "__more")

    new = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = []
            for text, spans in zip(part.column(index).to_pylist(), zip(*(part.column(len(names) + k).to_pylist() for k in range(2)), strict=True), strict=True):
                data, codes = (text or "").encode("utf-8", "replace"), np.concatenate([*map(_codes, spans)])
                codes = codes[codes & 1 == 0]
                if not len(codes):
                    made.append((len(data), 0, 0, data))
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, codes >> 8, 1)
                np.add.at(edges, (codes >> 8) + (codes >> 1 & 127) + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                made.append((len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = [pa.array([m[k] for m in made], kind) for k, (_, kind) in enumerate(new)]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], *columns], names=[*names, *(n for n, _ in new)])

    keys, spans = ["__id", "__mark"], ["__spans", "__more"]
    joined = known.join(first, keys, "left").join(second, keys, "left").select(*known.columns, *spans)
    joined = joined.union(named.where("__id is null").withColumns(dict.fromkeys(spans, F.lit(None)))).select(*names, *spans)
    schema_out = docs.schema
    for name, kind in zip((n for n, _ in new), ("long", "long", "long", "binary"), strict=True):
        schema_out = type(schema_out)(schema_out.fields).add(name, kind)
    return joined.mapInArrow(cut, schema_out)
