"""Every corpus operator applied to the whole tables of a folder.

Each function takes the session and a folder that holds ``documents``,
``labels``, ``benchmark`` and ``pages``, and returns one row per document or page
(packing: per piece) with a digest of what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from . import alignment, chat, decontamination, licenses, packing, passages, personal_data, quality, quality_rules, sharding, simhash, url_rules
from .common import sha256_text, stored
from .url_rules import Rule

SHARDS = 8
#: Which parts of the web to read. The longest rule that fits a URL decides.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def held_out() -> Column:
    """Whether a document is kept out of all training: one in five by its id, and those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest ``doc_id`` among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families and notices of every document."""
    docs = read_table(spark, folder, "documents")
    return licenses.find_licenses(docs, licenses.train(docs))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality classifier, fitted without the held-out documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality.train(docs, labels, ~held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    scored = quality.score_documents(read_table(spark, folder, "documents"), quality_model(spark, folder))
    accepted = (F.col("score") >= quality.REJECT_BELOW).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", accepted.alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when passages that earlier documents have are removed."""
    return passage_counts(passages.repeated_passages(read_table(spark, folder, "documents")))


def passage_counts(found: DataFrame) -> DataFrame:
    """Bytes, removed bytes and spans, and the SHA-256 of what stays, from the result of ``repeated_passages``."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence.

    The tokenizer files are read from ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    packed = packing.pack(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, fixed minimum requirements and the verdict of the learned rules."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    judged = quality_rules.apply_rules(docs, quality_rules.train_rules(docs, labels, ~held_out()))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256_text(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    base = ("email", "ip", "card", "phone")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        sha256_text(personal_data.listed(F.filter("spans", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to read each page, by its URL."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def balanced_shards(spark: SparkSession, folder: str, maps: str | None = None) -> DataFrame:
    """Shard of every document and its place there; all shards have nearly the same bytes.

    ``maps`` is the folder of the slot maps; without one, this run keeps its own.
    """
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), maps or run_folder(spark, "slot-maps"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.col("version").alias("map_version"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the training windows of every conversation hold, read back from their text and loss masks."""
    read = chat.read_back(chat.format_conversations(turns))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256_text(F.array_join(lines, "")).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        sha256_text(learned).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every document; their files lie where TOKENIZER_DIR says by default."""
    aligned = alignment.align(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    groups = F.when(F.col("groups") == "", "").otherwise(sha256_text(F.col("groups")))
    digests = stored(aligned.withColumn("groups_sha256", groups).drop("groups"), "alignment")
    return alignment.link_strengths(digests)
