"""Judging page addresses: allow and block rules, and naive Bayes over the words in hosts and paths.

Host names run words together. A unigram model of the words that the pages themselves use, with the
unwanted words below, splits each name where the product of word probabilities is largest (Viterbi).
Multinomial naive Bayes then scores host words and path tokens. It learns from the addresses: those
whose host has an unwanted word are examples of what to block, all others of what to allow. So it also
learns the words that keep company with unwanted ones, and blocks hosts that the list doesn't name.
Each class's token shares lean on those of all addresses, so a token tells nothing until it is more
common in one class, however few pages that class has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.batches import append_columns

#: Host words of sites that a training corpus leaves out: adult content, gambling, pill shops, spam and advertising.
UNWANTED = ("ad", "ads", "adult", "advert", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "loan", "loans", "nude", "pharma",
            "pharmacy", "pill", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx")
#: Words that unwanted hosts often join to others, so that names split in front of them.
COMPANIONS = ("buy", "cheap", "farm", "free", "online", "shop", "track", "win")
#: A host name's parts have 63 characters at most, so no word in them is longer.
LONGEST_WORD = 63
BUCKETS = 1 << 20
#: How many tokens with the shares of all addresses are added to each class.
LEANING = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls. A rule is a host and the start of a path."""
    name = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r)):
        own_host, slash, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        name, verdict = F.when(fits, text).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a name; what no word explains costs more with each character."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            n = counts.get(word, 0)
            cost = math.log(total / n) if n else math.log(total) + 3.0 * len(word)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def host_words(hosts: DataFrame, texts: DataFrame, given: tuple[str, ...]) -> DataFrame:
    """(host, words) for distinct ``host`` values, with word counts over all of ``texts`` (column ``text``); ``given`` words count as known."""
    labels = hosts.select("host", F.explode(F.array_distinct(F.split("host", r"[^a-z]+"))).alias("label")).where("label != ''")
    names = labels.select("label").distinct()
    pieces = names.select("label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("at"))
    pieces = pieces.select("label", F.explode(F.expr(f"transform(sequence(1, least({LONGEST_WORD}, length(label) - at + 1)), n -> substring(label, at, n))")).alias("word")).where("length(word) > 1").distinct()
    counts = texts.select(F.explode(F.split(F.translate("text", _UPPER, _LOWER), r"[^a-z]+")).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("word != ''").checkpoint()
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1
    known_words = dict.fromkeys(given, 1 + total // 1000)
    known = pieces.join(counts, "word").groupBy("label").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [split_name(label, {r["word"]: r["n"] for r in (rows if rows is not None else ())} | known_words, total) for label, rows in zip(part["label"], part["known"], strict=True)]
            yield pd.DataFrame({"label": part["label"], "words": found})

    words = names.join(known, "label", "left").mapInPandas(split, "label string, words array<string>")
    return labels.join(words, "label").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
               unwanted: tuple[str, ...] = UNWANTED, companions: tuple[str, ...] = COMPANIONS) -> DataFrame:
    """(id, host, path, rule, verdict, block_score) for each row of ``pages``.

    A rule decides where one fits; elsewhere a positive ``block_score`` (log odds) blocks. ``unwanted`` are
    host words of sites to block, ``companions`` words that often stand beside them. An address that is
    null or has no ``://`` has an empty host and path, no rule and no words, and is allowed. Repeated rows
    count as often as they come; without any unwanted host, only rules block.
    """
    judged = pages.select(id_col, host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    hosts = host_words(judged.select("host").distinct(), pages.select(F.col(text_col).alias("text")), (*unwanted, *companions)).checkpoint()
    tokens = F.concat(F.coalesce("words", F.array().cast("array<string>")), F.transform(F.array_remove(F.split(F.regexp_replace(F.translate("path", _UPPER, _LOWER), "[0-9]+", "0"), "[^a-z0]+"), ""), lambda t: F.concat(F.lit("/"), t)))
    rows = judged.join(hosts, "host", "left").select(id_col, "host", "path", F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, unwanted)).cast("array<string>")), F.lit(False)).alias("unwanted"), F.transform(tokens, lambda t: F.pmod(F.hash(t), F.lit(BUCKETS))).alias("tokens"))
    counted = rows.select("unwanted", F.explode("tokens").alias("token")).groupBy("token").agg(F.count_if("unwanted").alias("block"), F.count_if(~F.col("unwanted")).alias("allow")).toPandas()
    pages_of = dict(rows.groupBy("unwanted").count().collect())
    counts = np.zeros((BUCKETS, 2))
    counts[counted["token"]] = counted[["block", "allow"]]
    overall = counts.sum(1, keepdims=True) / max(counts.sum(), 1)
    shares = (counts + LEANING * overall) / (counts.sum(0) + LEANING)
    odds = np.zeros(BUCKETS)
    seen = counts.sum(1) > 0
    odds[seen] = np.log(shares[seen, 0] / shares[seen, 1])
    prior = math.log((pages_of.get(True, 0) + 1) / (pages_of.get(False, 0) + 1))
    blocks = True in pages_of

    def compute():
        return lambda lists: [[float(odds[t].sum()) + prior if t and blocks else 0.0 for t in lists]]

    scored = append_columns(rows, "tokens", "block_score double", compute)
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    return scored.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("block_score") > 0, "block").otherwise("allow")).alias("verdict"), "block_score")
