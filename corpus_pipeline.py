"""From raw documents to token ids: the stages a training corpus goes through.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last one returns token ids. Between
stages the documents are written as Parquet and read again, so a lost executor
or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality_rules
from halfstar.llm.queries import tokenizer_file
from halfstar.llm.tables import load
from halfstar.session import cut_lineage


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` but those whose id is in ``unwanted``; rows without an id stay."""
    return docs.join(cut_lineage(unwanted.select("doc_id").distinct(), "unwanted"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality_rules.judge(docs).filter("not kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates.group(docs).filter("doc_id != group_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, decontamination.find_leaks(docs, load(spark, data_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    encoded = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / byte_bpe.ID_BYTES).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
