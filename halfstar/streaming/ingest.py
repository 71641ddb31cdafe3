"""Streaming jobs over arriving rating files.

* ``ingest_rating_lines`` reads delivered raw-line files as they land, parses
  them with the same column expressions as the batch reader, and writes good
  rows and rejected lines to two exactly-once tables. Progress lives in the
  query checkpoint, so a stopped job resumes where it left off; a micro-batch
  replayed after a stop is written again under a new attempt and only one
  attempt per batch is ever read.
* ``upsert_ratings`` keeps the current rating of every (user, item) pair in a
  keyed table. Each micro-batch is merged into it: one grouped ``max`` (latest
  time, null oldest, then higher rating) over the batch and the table says which
  pairs change, and only those are appended. So the arrival order does not
  matter and exact repeats change nothing. The current rating of a pair is the
  greatest of its changes.
* ``stream_activity_counts`` keeps per-item counts and rating sums of the
  current ratings. It merges batches in the same way, and every change carries
  what it does to its item: +1 and the rating for a new pair, 0 and the
  difference for a re-rating. These are summed per item in each batch and
  committed once, so late rows and re-ratings are counted correctly and restarts
  never double count.

A micro-batch takes all files that have arrived, so that a large delivery is
spread over the whole cluster; ``max_files_per_trigger`` bounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.functions.columns import latest_rating_winner, on_half_star_grid
from halfstar.sources.lines import parse_rating_lines
from halfstar.sources.tables import RATINGS_SCHEMA, RATING_LINES_SCHEMA
from halfstar.streaming.sink import commit_batch, read_committed

GOOD_SCHEMA = "line_id long, user_id long, item_id long, rating double, rated_at timestamp_ntz"
REJECTED_SCHEMA = "line_id long, file string, line_no long, line string, reason string"
CHANGES_SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp_ntz, dn long, dsum double"
DELTA_SCHEMA = "item_id long, dn long, dsum double"


def _run(query_writer, available_now: bool = True, timeout_s: float | None = None):
    if available_now:
        query_writer = query_writer.trigger(availableNow=True)
    q = query_writer.start()
    q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _arriving(spark: SparkSession, schema: StructType, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# ---------------------------------------------------------------- raw lines -> typed table


def ingest_rating_lines(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Parse delivered line files (Parquet with the raw-lines schema) into
    ``<table_root>/good`` and ``<table_root>/rejected``."""
    lines = _arriving(spark, RATING_LINES_SCHEMA, landing, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch)
        commit_batch(parsed.rows, f"{table_root}/good", batch_id)
        commit_batch(parsed.rejected, f"{table_root}/rejected", batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed ratings table: one row per good line."""
    return read_committed(spark, f"{table_root}/good", GOOD_SCHEMA)


def read_ingest_rejects(spark: SparkSession, table_root: str) -> DataFrame:
    return read_committed(spark, f"{table_root}/rejected", REJECTED_SCHEMA)


# ---------------------------------------------------------------- upserts keyed by pair


def ratings_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving ratings; those off the half-star grid are ignored."""
    return _arriving(spark, RATINGS_SCHEMA, landing, max_files_per_trigger).filter(on_half_star_grid("rating"))


def merge_batch(batch: DataFrame, table_root: str, batch_id: int) -> DataFrame:
    """Merge a micro-batch into the keyed table; returns the changes as they were written.

    ``dn`` and ``dsum`` say how a change alters its item's number and sum of
    ratings. A replayed batch is merged into the table as it was before it.
    """
    root = f"{table_root}/changes"
    earlier = read_committed(batch.sparkSession, root, CHANGES_SCHEMA, before=batch_id)
    columns = ["user_id", "item_id", "rating", "rated_at"]
    both = batch.select(*columns, F.lit(True).alias("new")).union(earlier.select(*columns, F.lit(False)))
    rating = F.struct(F.col("rated_at").isNotNull().alias("has_time"), "rated_at", "rating")
    merged = both.groupBy("user_id", "item_id").agg(
        F.max(F.when(F.col("new"), rating)).alias("new"), F.max(F.when(~F.col("new"), rating)).alias("old"))
    changed = merged.filter(F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") > F.col("old"))))
    path = commit_batch(changed.select(
        "user_id", "item_id", "new.rating", "new.rated_at", F.col("old").isNull().cast("long").alias("dn"),
        (F.col("new.rating") - F.coalesce("old.rating", F.lit(0.0))).alias("dsum")), root, batch_id)
    return batch.sparkSession.read.schema(CHANGES_SCHEMA).parquet(path)


def upsert_ratings(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Merge arriving ratings into the table keyed by (user, item)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, table_root, batch_id)

    writer = ratings_stream(spark, landing, max_files_per_trigger).writeStream
    _run(writer.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The keyed table: the current rating of each pair."""
    changes = read_committed(spark, f"{table_root}/changes", CHANGES_SCHEMA)
    return (changes.groupBy("user_id", "item_id").agg(latest_rating_winner().alias("w"))
            .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at")))


# ---------------------------------------------------------------- running per-item counts


def count_batch(batch: DataFrame, table_root: str, batch_id: int) -> None:
    """Merge a micro-batch and record how it changes each item's number and sum of ratings."""
    changes = merge_batch(batch, table_root, batch_id)
    per_item = changes.groupBy("item_id").agg(F.sum("dn").alias("dn"), F.sum("dsum").alias("dsum"))
    commit_batch(per_item, f"{table_root}/deltas", batch_id)


def stream_activity_counts(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Maintain per-item counts and rating sums over the current ratings."""
    def write(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, table_root, batch_id)

    writer = ratings_stream(spark, landing, max_files_per_trigger).writeStream
    _run(writer.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def read_activity_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """``item_id, n, mean_rating`` from the committed deltas."""
    deltas = read_committed(spark, f"{table_root}/deltas", DELTA_SCHEMA)
    return (deltas.groupBy("item_id").agg(F.sum("dn").alias("n"), F.sum("dsum").alias("s"))
            .filter(F.col("n") > 0)
            .select("item_id", F.col("n").cast("long").alias("n"), (F.col("s") / F.col("n")).alias("mean_rating")))
