"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.batches import read_table
from seatwise.llm.decontamination import find_benchmark_passages
from seatwise.llm.language import UNDETERMINED, fit_language_model, identify_language
from seatwise.llm.near_duplicates import near_duplicates
from seatwise.llm.packing import pack_documents
from seatwise.llm.queries import tokenizer_file
from seatwise.llm.repeated_passages import cut_repeated_passages
from seatwise.session import job_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for the names of all columns but id and text, so that no result of an operator replaces them."""
    return docs.toDF(*(name if name in ("doc_id", "text") else f"__{k}" for k, name in enumerate(docs.columns)))


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, under their own names."""
    return found.select(*set_aside(docs).columns).toDF(*docs.columns)


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without text or letters go, and only those if no document has a language to learn from."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(set_aside(docs), model)
    return restored(found.where(F.col("lang_pred") != UNDETERMINED), docs)


def unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, once if its row is repeated."""
    repeated = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*(f"`{name}`" for name in docs.columns)).dropDuplicates(["doc_id", "text"])


def whole_characters(data: str) -> Column:
    """UTF-8 bytes as text, without the parts of characters that were cut in two."""
    own, stand_in, nothing = F.lit("\ufffd"), F.lit("\ufdd0"), F.lit("")  # a text's own replacement characters step aside
    valid = F.make_valid_utf8(F.replace(F.col(data).cast("string"), own, stand_in))
    return F.replace(F.replace(valid, own, nothing), stand_in, own)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; a character cut in two goes, and so does a document of which nothing is left."""
    cut = cut_repeated_passages(set_aside(docs)).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(whole_characters("kept"))
    left = restored(cut.withColumn("text", text), docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = find_benchmark_passages(set_aside(docs), read_table(spark, data_dir, "benchmark"))
    return restored(found.where(~F.col("contaminated")), docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the remaining documents goes in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language_id", identified),
    ("near_duplicates", unique),
    ("repeated_passages", without_repeats),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared folder and read by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{job_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
