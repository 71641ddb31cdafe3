"""The corpus jobs: each applies one operator to a data folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import (byte_bpe, decontamination, hard_negatives, language_model, near_duplicates, page_text,
                          personal_data, quality_classifier, quality_rules, sequence_packing, token_alignment,
                          token_counts, toxicity)
from halfstar.llm.tables import load

CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by the checksum of their id: never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other, word for word or nearly so: one group id per document."""
    return near_duplicates.group(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learned from the labelled ones outside the held-out third."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    weights = quality_classifier.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality_classifier.score(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, from 0 to 3, learned from the labelled ones outside the held-out third."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.score(docs, toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label"))))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which test items, word for word or edited."""
    return decontamination.find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document takes, and whether that is over a 2,048-token context."""
    counted = token_counts.count_tokens(load(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data: counts by kind, all spans, and a digest of the pattern matches."""
    def written(spans: Column) -> Column:
        names = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    found = personal_data.find(load(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["strict"])

    def count(number: int) -> Column:
        # A second parameter of the lambda would receive each span's position.
        return F.size(F.filter(base, lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids and back: token count, and digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(load(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / byte_bpe.ID_BYTES).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind each verdict."""
    return quality_rules.judge(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without what surrounds the article."""
    return page_text.extract(load(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document's words are, by counts over all documents."""
    return language_model.score(load(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's byte-level and sentence-piece tokens correspond, and how common their links are."""
    return token_alignment.align(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                 tokenizer_file("piece_bpe_32k.model"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings that are close to an anchor but have another label, for each of its closest ones with the same.

    Every hundredth vector is an anchor. Every seventh label is moved on by one
    first, so that some near vectors disagree with their neighbours.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = load(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), moved.alias("label"), hard_negatives.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine(vectors, F.col("id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    pieces = sequence_packing.cut_documents(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), CONTEXT_TOKENS)
    sized = pieces.select("doc_id", "piece", "start",
                          (F.octet_length("token_ids") / sequence_packing.ID_BYTES).cast("long").alias("length"),
                          F.crc32("token_ids").alias("ids_crc32"))
    return sequence_packing.pack(sized, CONTEXT_TOKENS)
