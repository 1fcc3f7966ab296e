"""The operators applied with production parameters to the whole tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.archives import read_archives, write_archives
from seatwise.llm.batches import held_out, read_table
from seatwise.llm.collocations import collocations
from seatwise.llm.decontamination import find_benchmark_passages
from seatwise.llm.embeddings import link_similar_vectors
from seatwise.llm.language import fit_language_model, identify_language
from seatwise.llm.near_duplicates import near_duplicates
from seatwise.llm.packing import pack_documents
from seatwise.llm.repeated_passages import cut_repeated_passages
from seatwise.llm.tokens import count_tokens
from seatwise.llm.toxicity import fit_toxicity, score_toxicity
from seatwise.llm.urls import judge_urls
from seatwise.session import job_dir


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many of their words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9, and each one's number of links."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select("doc_id", "n_words", "n_tokens")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by at least 85 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stays once passages of 50 bytes or more that earlier documents hold are cut."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC packages in the shared folder and read back: size, digest and revisits."""
    folder = f"{job_dir(spark, 'archives')}/{uuid.uuid4().hex}"
    packages = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(packages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Hosts with paths that are always or never taken; the longest that fits an address decides.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page addresses to take, by rules and by the words in their hosts and paths."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
