"""Words that belong together: phrases that occur far more often than their parts suggest.

Frequent phrases are found by length (Apriori). A phrase can only be frequent if both phrases one word
shorter inside it are, so each pass over the texts counts the phrases of one length that the frequent
shorter ones allow. Most words of a large corpus are rare, and what holds them is not counted at all. A
task adds up a bounded block of texts before it passes counts on.

The frequent phrases of a pass travel to the next one as a bit field of fixed size. It lets through all
of them and some others, which the exact counts remove.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.batches import shuffles_removed, slices
from seatwise.llm.shingles import mixed

#: Text that a shard holds, in bytes.
SHARD = 32 << 20
#: Size of the bit field, in bits.
FIELD = 1 << 28
#: Phrases that leave a task together.
PHRASES = 1 << 16
_BYTES = bytes(b | 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_STEP = np.random.default_rng(13).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class Shard:
    """The words of some texts as numbers, -1 where a piece of text ends."""

    def __init__(self, texts: list[str], language: str) -> None:
        data = "\n".join(texts).encode().translate(_BYTES).replace(b"\n", b" \n ")
        coded = pc.split_pattern(pa.array([data], pa.large_binary()), " ").flatten().dictionary_encode()
        self.language, self.vocabulary = language, coded.dictionary
        numbers = np.arange(len(self.vocabulary), dtype=np.int32)
        for mark, number in ((b"\n", -1), (b"", -2)):
            numbers[pc.equal(self.vocabulary, pa.scalar(mark, pa.large_binary())).to_numpy(zero_copy_only=False)] = number
        words = numbers[coded.indices.to_numpy()]
        self.words = words[words > -2]

    def hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(starts, hashes) of all phrases of ``length`` words, repeated ones included."""
        seed = xxhash.xxh32_intdigest(self.language)
        word = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in self.vocabulary.to_pylist()], np.uint64)
        inside = self.words >= 0
        for k in range(1, length):
            inside = inside[:-1] & (self.words[k:] >= 0)
        starts = np.flatnonzero(inside)
        sums = np.zeros(len(starts), np.uint64)
        for k in range(length):
            sums += word[self.words[starts + k]] * _STEP[k]
        return starts, mixed(sums)

    def phrases(self, length: int, field: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """(starts, counts) of the different phrases of ``length`` words; ``field`` must allow both phrases one word shorter."""
        if length == 1:
            at = np.flatnonzero(self.words >= 0)
        else:
            starts, hashes = self.hashes(length - 1)
            bit = hashes & np.uint64(FIELD - 1)
            allowed = np.zeros(len(self.words) + 1, bool)
            allowed[starts] = field[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
            at = np.flatnonzero(allowed[:-1] & allowed[1:])
        code, codes = self.words[at].astype(np.int64), len(self.vocabulary)
        for k in range(1, length):
            if codes * len(self.vocabulary) >= 1 << 63:
                different, code = np.unique(code, return_inverse=True)
                codes = len(different)
            code, codes = code * len(self.vocabulary) + self.words[at + k], codes * len(self.vocabulary)
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        return at[first], counts

    def spelled(self, starts: np.ndarray, length: int) -> pa.Array:
        words = [self.vocabulary.take(pa.array(self.words[starts + k])) for k in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string())


def _shards(batches: Iterator[pa.RecordBatch], size_limit: int) -> Iterator[Shard]:
    """Bounded blocks of (language, text, bytes) rows, each of one language."""
    held, size = defaultdict(list), 0
    for part in slices(batches):
        for language, text, n_bytes in zip(*(c.to_pylist() for c in part.columns), strict=True):
            held[language].append(text)
            size += n_bytes
        if size >= size_limit:
            yield from (Shard(held.pop(language), language) for language in list(held))
            size = 0
    yield from (Shard(held.pop(language), language) for language in list(held))


def _counted(texts: DataFrame, length: int, field: np.ndarray | None, shard_bytes: int) -> DataFrame:
    """(lang, phrase, n): how often each shard holds the phrases of ``length`` words that ``field`` allows.

    Single words need no field. With them comes a row without a phrase, which counts all words.
    """
    sent = texts.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda language, phrases, n: pa.RecordBatch.from_arrays([pa.array([language] * len(n), pa.string()), phrases, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])
        for shard in _shards(batches, shard_bytes):
            starts, counts = shard.phrases(length, sent.value)
            if length == 1:
                yield row(shard.language, pa.nulls(1, pa.string()), [counts.sum()])
            for k in range(0, len(starts), PHRASES):
                yield row(shard.language, shard.spelled(starts[k : k + PHRASES], length), counts[k : k + PHRASES])

    return texts.mapInArrow(run, "lang string, phrase string, n long")


def _bit_field(phrases: DataFrame, length: int, shard_bytes: int) -> np.ndarray:
    """Which hashes, modulo the field's size, belong to one of ``phrases`` (lang, phrase), all of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            yield pa.RecordBatch.from_arrays([pa.array(shard.hashes(length)[1].view(np.int64))], names=["hash"])

    hashes = phrases.select("lang", "phrase", F.octet_length("phrase").cast("long")).mapInArrow(run, "hash long")
    bit = F.pmod("hash", F.lit(FIELD)) + 1  # Spark's bitmaps count from 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    field = np.zeros((FIELD // 32768, 4096), np.uint8)
    for row in parts.toLocalIterator():
        field[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return field.reshape(-1)


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang", shard_bytes: int = SHARD) -> DataFrame:
    """(lang, phrase, length, n) for all phrases of up to ``longest`` words that occur ``support`` times or more in their language.

    Letters A-Z are lower-cased. A phrase lies within a piece of text between two of ``.,;:!?`` or line
    ends; blanks and tabs part its words, which ``phrase`` joins with single blanks. Overlapping
    occurrences all count. A row with a null phrase and length 0 holds the number of all words of the
    language. Rows without a language count as ``und``; those without text hold no words. Other columns
    are not read, and repeated rows count as often as they come. A task holds ``shard_bytes`` of text at a time.
    """
    lang, text = F.coalesce(F.col(lang_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(lang.alias("lang"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    found, field = [], None
    with shuffles_removed(texts.sparkSession):
        for length in range(1, longest + 1):
            counts = _counted(texts, length, field, shard_bytes).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            counts = counts.where((F.col("n") >= support) | F.col("phrase").isNull())
            counts = counts.select("lang", "phrase", F.when(F.col("phrase").isNull(), 0).otherwise(length).alias("length"), "n").checkpoint()
            found.append(counts)
            if length < longest:
                field = _bit_field(counts.where("phrase is not null"), length, shard_bytes)
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, percent: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang", shard_bytes: int = SHARD) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases by how tightly their words belong together.

    A phrase of two words or more that occurs ``a`` times is cut in two where that is least surprising:
    ``l`` and ``r`` count its parts, ``n`` all words, and the score is 1000 a n / (l r), rounded down; of
    equal cuts the first counts. A phrase goes if a longer one that holds it occurs at least ``percent``
    hundredths as often. Ties rank by ``a``, then by phrase. See ``frequent_phrases`` for how texts are read.
    """
    counts = frequent_phrases(docs, support, longest, text_col, lang_col, shard_bytes).checkpoint()
    totals = counts.where("length = 0").select("lang", F.col("n").alias("n"))
    known = counts.where("length > 0").select("lang", "phrase", "length", F.col("n").alias("a"))
    phrases = known.where("length > 1").withColumn("words", F.split("phrase", " "))

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    side = lambda phrase, n: known.select("lang", F.col("phrase").alias(phrase), F.col("a").alias(n))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    held = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = held.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
