"""Cleaning typed ratings before any analysis.

The ratings export repeats rows, re-rates pairs, names unknown items and carries
impossible values. Every model in this package starts from the *valid ratings*:
half-star values only, one row per (user, item), the rating given last winning.
All steps here are aggregates that combine map-side, so a movie or member that
holds a large share of the rows does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import latest_half_star, on_half_star_grid

PAIR = ["user_id", "item_id"]
RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]
# Largest number of copies of one row restored by a single task.
COPY_CHUNK = 100_000


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item) with a half-star rating.

    Ratings off the half-star grid (and null ones) are dropped. Among the rows of
    a pair the latest ``rated_at`` wins, a null time counting as oldest, then the
    higher rating; exact repeats collapse. Few pairs repeat, so rows go to their
    pair's task first and are merged only there, in a hash table.
    """
    return (ratings.filter(on_half_star_grid("rating"))
            .repartition(*PAIR).groupBy(*PAIR)
            .agg(latest_half_star().alias("w"))
            .select(*PAIR, F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at")))


def enrich_ratings(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach title and genres to every rating, keeping ratings of unknown items.

    A left join on ``item_id``; the catalog has one row per item, so no rating
    is duplicated. Adaptive execution broadcasts the catalog when its measured
    size is small and otherwise splits a hot item's partition.
    """
    return valid.join(catalog.select("item_id", "title", "genres"), "item_id", "left") \
        .select(*RATING_COLUMNS, "title", "genres")


def quarantine_ratings(ratings: DataFrame, catalog: DataFrame, spread_copies: bool = True) -> DataFrame:
    """Mark every input row ``accepted`` or ``rejected`` with a reason.

    Reasons, first match wins: ``null_rating``, ``bad_rating`` (off the half-star
    grid), ``null_time``, ``unknown_item`` (not in the catalog) and ``repeat``.
    Among rows passing the first four checks, each pair accepts exactly one row:
    the latest ``rated_at``, then the higher rating; its exact copies and all
    other rows of the pair are repeats. One output row per input row.

    Exact copies are first counted per distinct row (a map-side combining
    aggregate), the winner is chosen per pair by another aggregate, and the
    copies are restored from their counts, so no pair's rows are gathered into
    one task.
    """
    known = catalog.select("item_id").distinct().withColumn("_known", F.lit(True))
    checked = ratings.select(*RATING_COLUMNS).join(known, "item_id", "left").withColumn(
        "reason",
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~on_half_star_grid("rating"), F.lit("bad_rating"))
        .when(F.col("rated_at").isNull(), F.lit("null_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_item")),
    )
    early = checked.filter(F.col("reason").isNotNull()).select(
        *RATING_COLUMNS, F.lit("rejected").alias("status"), "reason")

    candidates = checked.filter(F.col("reason").isNull()).select(*RATING_COLUMNS)
    copies = candidates.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    winners = copies.groupBy(*PAIR).agg(F.max(F.struct("rated_at", "rating")).alias("_win"))
    judged = copies.join(winners, PAIR).withColumn(
        "_is_winner",
        (F.col("rated_at") == F.col("_win.rated_at")) & (F.col("rating") == F.col("_win.rating")))
    # The winning distinct row yields one accepted row and (copies - 1) repeats;
    # every other distinct row yields only repeats. Copies are restored in
    # chunks of at most COPY_CHUNK rows: the chunk descriptors (a few per
    # distinct row) are spread over tasks by a hash of the row and chunk, so a
    # row repeated a billion times is expanded by many tasks, not one.
    chunked = judged.select(
        *RATING_COLUMNS, "_is_winner", "_copies",
        F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / COPY_CHUNK).cast("long"))).alias("_chunk"))
    spread = chunked.repartition(*PAIR, "_chunk") if spread_copies else chunked
    expanded = spread.select(
        *RATING_COLUMNS, "_is_winner", "_chunk",
        F.explode(F.sequence(
            F.col("_chunk") * COPY_CHUNK + 1,
            F.least(F.col("_copies"), (F.col("_chunk") + 1) * COPY_CHUNK))).alias("_copy"))
    first = F.col("_is_winner") & (F.col("_copy") == 1)
    accepted_or_repeat = expanded.select(
        *RATING_COLUMNS,
        F.when(first, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(first, F.lit(None).cast("string")).otherwise(F.lit("repeat")).alias("reason"),
    )
    return early.unionByName(accepted_or_repeat)


def validate_unique_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once, which must be merged before building a matrix.

    ``n_rows`` counts all rows of the pair (null ratings and exact repeats
    included); ``n_distinct`` counts distinct (rating, rated_at) combinations,
    a null counting as a value. Pairs seen once are absent.
    """
    per_value = ratings.groupBy("user_id", "item_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy(*PAIR)
            .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct"))
            .filter(F.col("n_rows") >= 2))


def anti_join_rows(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``rows`` with no match in ``other`` on all shared columns.

    Nulls match nulls (``<=>``), and every copy of a matched row is removed,
    unlike ``exceptAll`` which removes one copy per match.
    """
    shared = [c for c in rows.columns if c in other.columns]
    right = other.select(*shared).distinct().alias("_r")
    cond = None
    for c in shared:
        eq = F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_r.`{c}`"))
        cond = eq if cond is None else cond & eq
    return rows.alias("_l").join(right, cond, "left_anti").select(*[F.col(f"_l.`{c}`") for c in rows.columns])
