"""The datasets every job starts from, built from a data folder.

``valid`` is the cleaned ratings table (half-star values, one row per pair).
The *outer* split marks 10% of it as holdout (seed 1) and returns cold rows to
development; the *inner* split marks 35% (seed 123) as test candidates and drops
cold ones. Both splits are exact and repeatable (see ``operators.splitting``).

Each split is saved once under the shared checkpoint folder, for the rating
files it was made from and its parameters, and every job reads it from there. A
file that is added, replaced or removed gives a new split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.cleaning import enrich_ratings, valid_ratings
from halfstar.operators.splitting import holdout_drop_cold, holdout_return_cold, stratified_split
from halfstar.session import fingerprint, state_path
from halfstar.sources import snapshots
from halfstar.sources.lines import read_catalog
from halfstar.sources.tables import load_movie_lines, load_ratings, table_path

INNER_P, INNER_SEED = "0.35", 123
OUTER_P, OUTER_SEED = "0.1", 1
SPLIT_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz, split string"


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(load_ratings(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(load_movie_lines(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_ratings(valid(spark, data_dir), catalog(spark, data_dir))


def _saved_split(spark: SparkSession, data_dir: str, settings: tuple, make: Callable[[], DataFrame]) -> DataFrame:
    """The split saved for these rating files and ``settings``; made and saved first if there is none."""
    # Only the files' names, sizes and times are read.
    files = spark.read.format("binaryFile").load(table_path(data_dir, "ratings"))
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    root = state_path(spark, "splits", fingerprint(data_dir.rstrip("/"), *state, *settings))
    if snapshots.latest_version(spark, root) is None:
        snapshots.write_version(make(), root, ["split"])
    return snapshots.read_latest(spark, root, SPLIT_SCHEMA)


def inner_split(spark: SparkSession, data_dir: str, p: str = INNER_P, seed: int = INNER_SEED) -> DataFrame:
    """``user_id, item_id, rating, rated_at, split`` with split ``train``/``test``, without any holdout row."""
    return _saved_split(spark, data_dir, ("inner", OUTER_P, OUTER_SEED, p, seed),
                        lambda: holdout_drop_cold(stratified_split(development(spark, data_dir), p, seed)))


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = inner_split(spark, data_dir)
    return (s.filter(F.col("split") == "train").drop("split"),
            s.filter(F.col("split") == "test").drop("split"))


def outer_split(spark: SparkSession, data_dir: str, p: str = OUTER_P, seed: int = OUTER_SEED) -> DataFrame:
    """``user_id, item_id, rating, rated_at, split`` with ``development``/``holdout``."""
    return _saved_split(spark, data_dir, ("outer", p, seed),
                        lambda: holdout_return_cold(stratified_split(valid(spark, data_dir), p, seed)))


def development(spark: SparkSession, data_dir: str) -> DataFrame:
    return outer_split(spark, data_dir).filter(F.col("split") == "development").drop("split")


def development_holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = outer_split(spark, data_dir)
    return (s.filter(F.col("split") == "development").drop("split"),
            s.filter(F.col("split") == "holdout").drop("split"))


def enriched_development(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_ratings(development(spark, data_dir), catalog(spark, data_dir))
