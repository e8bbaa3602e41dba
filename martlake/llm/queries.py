"""Runnable corpus jobs over whole tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator with production parameters and reduces texts, spans
and files to the counts and digests that make a result easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    benchmark_leaks, byte_bpe, byte_filters, line_rules, line_runs, log_bilinear, near_duplicates, reply_trees, toxicity,
    turn_repair, vector_codes, virtual_slots, warc,
)
from martlake.llm.rows import is_held_out
from martlake.session import fresh_dir, materialize
from martlake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules.

    A document passes with at least 50 words, at most half of them in repeated
    three-word windows, and at least half of its characters outside lines that
    are boilerplate on its source.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    judged = line_rules.line_frequency_verdicts(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return line_rules.text_statistics(judged).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"), "boilerplate_share",
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of what is left, after removing lines earlier documents hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all turns and of the trained text, read back from the formatted conversations."""
    formatted = reply_trees.format_paths(reply_trees.chain_turns(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return reply_trees.read_back(formatted).withColumn("__learnt", F.array_join("learnt", "")).select(
        F.col("tree.id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("__learnt").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("__learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.tokenize(docs, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; two thirds of the labelled ones may be learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").select("doc_id", "toxic"))
    return docs.select("doc_id", is_held_out("doc_id", 3, 1).alias("held_out"), model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality; four fifths of the labelled ones may be learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = byte_filters.fit(docs, read_table(spark, tables_dir, "labels").select("doc_id", "quality"))
    return docs.select("doc_id", is_held_out("doc_id", 5, 0).alias("held_out"), byte_filters.score(net, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives written from all pages hold when they are read back."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, from add-one word counts and from the log-bilinear model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return log_bilinear.score_corpus(docs).select(
        "doc_id", is_held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark item a document holds, word for word or paraphrased."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = benchmark_leaks.benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """The shard of every document and its place there, with nearly the same number of bytes in every shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = virtual_slots.place_rows(docs, F.col("size"), shards, fresh_dir(spark, "slot-map"), content=F.col("text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for every ``conv_id`` of ``conversations``."""

    def turns_with(fault: int) -> Column:
        return F.size(F.filter("before", lambda t: t["fault"] == fault)).cast("bigint")

    ids = conversations.select("conv_id").distinct()
    gaps = turns.groupBy(F.col("conv_id").alias("__id")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    whole = turn_repair.repair(turns).groupBy(F.col("conv_id").alias("__conv")).agg(
        F.sort_array(F.collect_list(F.struct("block", "turns", "repaired", "edits"))).alias("blocks"), F.sum("cost").alias("cost"))
    turns_before = F.flatten(F.transform("blocks", lambda b: b["turns"]))
    said = F.transform(F.flatten(F.transform("blocks", lambda b: b["repaired"])), lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    initials = F.array_join(F.transform("before", lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, " ")), "")
    digests = whole.withColumn("before", turns_before).select(
        "__conv", "cost",
        turns_with(turn_repair.BLANK).alias("blank"), turns_with(turn_repair.DUPLICATE).alias("duplicate"),
        turns_with(turn_repair.TRUNCATED).alias("truncated"),
        (F.size("before") - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("bigint").alias("illegal"),
        F.array_join(F.transform("blocks", lambda b: b["edits"]), "").alias("audit"),
        F.sha2(F.array_join(said, "\n").cast("binary"), 256).alias("repaired_sha256"))
    found = ids.join(digests, F.col("conv_id").eqNullSafe(F.col("__conv")), "left").join(
        gaps, F.col("conv_id").eqNullSafe(F.col("__id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable vector, its exact error, and the error summed over all vectors of its label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    scaled = vector_codes.scaled_vectors(vectors, "embedding")
    books = vector_codes.fit_codebooks(scaled)
    coded = materialize(vector_codes.encode(scaled, books).drop("scaled"), "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
