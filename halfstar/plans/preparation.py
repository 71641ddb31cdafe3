"""Turning the raw exports into saved development and holdout sets.

``prepare_dataset`` parses the raw ratings lines and catalog lines with explicit
schemas, writes the rejected lines to a quarantine table, keeps one rating per
(user, item) (latest time, then higher rating), attaches titles and genres, and
marks the outer split: 10% held out by seeded hash within rating strata, with
held-out rows whose user or item is unseen returned to development. The result
is written as a versioned table partitioned by split; ``load_or_prepare`` reuses
the newest committed version unless a refresh is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import latest_rating_winner
from halfstar.operators.splitting import holdout_return_cold, stratified_split
from halfstar.plans.datasets import OUTER_P, OUTER_SEED
from halfstar.session import fingerprint, state_path
from halfstar.sources import snapshots
from halfstar.sources.lines import parse_catalog_lines, parse_rating_lines
from halfstar.sources.tables import load_movie_lines, load_rating_lines, table_path

SPLITS = ("development", "holdout")
PREPARED_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "title", "genres"]
PREPARED_SCHEMA = ("user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz, title string, genres string, "
                   "split string")


def one_per_pair(rows: DataFrame) -> DataFrame:
    """One rating per (user, item): latest ``rated_at`` (null oldest), then higher rating."""
    return (rows.groupBy("user_id", "item_id").agg(latest_rating_winner().alias("w"))
            .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at")))


def quarantine_root(spark: SparkSession, source: str, what: str) -> str:
    return state_path(spark, "quarantine", what, fingerprint(source))


def read_rating_lines_job(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Good rating lines as typed rows; rejected lines are written to ``quarantine``.

    ``quarantine`` defaults to a folder under the shared checkpoint location
    keyed by the source path.
    """
    lines = load_rating_lines(spark, data_dir)
    parsed = parse_rating_lines(lines)
    target = quarantine or quarantine_root(spark, table_path(data_dir, "rating_lines"), "rating_lines")
    snapshots.write_version(parsed.rejected, target)
    return parsed.rows


def prepare_rows(spark: SparkSession, data_dir: str, p: str = OUTER_P, seed: int = OUTER_SEED) -> DataFrame:
    """The prepared rows with their ``split``, before saving."""
    good = read_rating_lines_job(spark, data_dir)
    catalog = parse_catalog_lines(load_movie_lines(spark, data_dir))
    snapshots.write_version(catalog.rejected, quarantine_root(spark, table_path(data_dir, "movie_lines"), "movie_lines"))
    marked = holdout_return_cold(stratified_split(one_per_pair(good), p, seed))
    # Titles and genres come last, so that the split never carries them.
    return marked.join(catalog.rows, "item_id", "left").select(*PREPARED_COLUMNS, "split")


def prepared_root(spark: SparkSession, data_dir: str) -> str:
    return state_path(spark, "prepared", fingerprint(data_dir.rstrip("/")))


def prepare_dataset(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Prepare, save as a new version partitioned by split, and return the saved rows."""
    rows = prepare_rows(spark, data_dir)
    return snapshots.write_partitioned_snapshot(rows, root or prepared_root(spark, data_dir))


def load_or_prepare(spark: SparkSession, data_dir: str, split: str = "development", refresh: bool = False,
                    root: str | None = None) -> DataFrame:
    """Rows of one split from the saved table, rebuilding it when missing or asked.

    The saved table is reused when a committed version exists and ``refresh``
    is false; a run stopped before its commit left no visible version, so the
    next call rebuilds.
    """
    if split not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}, not {split!r}")
    root = root or prepared_root(spark, data_dir)
    if refresh or snapshots.latest_version(spark, root) is None:
        prepare_dataset(spark, data_dir, root)
    return snapshots.read_split(spark, root, split, schema=PREPARED_SCHEMA).select(*PREPARED_COLUMNS)


def write_snapshot(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Persist marked rows as a table partitioned by split and read them back."""
    return snapshots.write_partitioned_snapshot(rows.select(*PREPARED_COLUMNS, "split"), root)
