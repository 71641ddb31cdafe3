"""Profiles of a ratings table: shapes, activity, histograms and top lists.

All of these are grouped aggregates whose results are small (one row per item,
user or star value). Top lists sort only the aggregated counts, and a rank is
assigned after the limit, so no window ever runs over the ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Title patterns whose rating histograms are compared by default: regular
# expressions matched anywhere in the title, case-sensitive.
DEFAULT_TITLE_PATTERNS = ["Harbor Girl", "^Silent", "Nova 3"]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")) \
        .withColumn("n_columns", F.lit(len(df.columns)).cast("long"))


def _one_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-value DataFrames (column ``v``) into a single row.

    The parts are unioned as ``(name, v)`` rows and folded by one tiny
    aggregate, so no join is needed.
    """
    rows = None
    for name, part in parts.items():
        tagged = part.select(F.lit(name).alias("_k"), F.col("v").cast("long").alias("v"))
        rows = tagged if rows is None else rows.unionByName(tagged)
    return rows.agg(*[F.max(F.when(F.col("_k") == name, F.col("v"))).alias(name) for name in parts])


def distinct_counts(df: DataFrame) -> DataFrame:
    """One row: exact numbers of distinct users and items.

    Two separate distinct aggregates (each combined map-side) folded into one
    row, instead of one aggregate that would expand every row twice.
    """
    users = df.select("user_id").distinct().agg(F.count(F.lit(1)).alias("v"))
    items = df.select("item_id").distinct().agg(F.count(F.lit(1)).alias("v"))
    return _one_row({"n_users": users, "n_items": items})


def activity(df: DataFrame, key: str) -> DataFrame:
    """Rows per key: ``<key>, n``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("n"))


def peak_activity(df: DataFrame) -> DataFrame:
    """One row: the most rows held by one item and by one user."""
    items = activity(df, "item_id").agg(F.max("n").alias("v"))
    users = activity(df, "user_id").agg(F.max("n").alias("v"))
    return _one_row({"max_item_n": items, "max_user_n": users})


def top_active(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` keys with most rows: ``rank, <key>, n``.

    Ordered by count descending then key ascending; ties get distinct ranks. The
    limit runs first as a distributed top-n, then the at most ``n`` survivors
    are numbered.
    """
    top = activity(df, key).orderBy(F.desc("n"), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc(key))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), key, "n")


def rating_histogram(df: DataFrame) -> DataFrame:
    """Rows per distinct rating value; values that never occur are absent."""
    return df.groupBy("rating").agg(F.count(F.lit(1)).cast("long").alias("n"))


def title_histograms(ratings: DataFrame, catalog: DataFrame, patterns: Sequence[str] = DEFAULT_TITLE_PATTERNS) -> DataFrame:
    """Rating histograms pooled over all titles matching each pattern.

    A row counts once for every pattern its title matches; null titles match
    nothing. Patterns are matched once for each title of the catalog, and only
    the movies found are joined to their ratings.
    """
    title = F.col("title")
    matched = F.array(*[F.when(title.rlike(p), F.lit(p)) for p in patterns])
    movies = catalog.select("item_id", F.explode(F.filter(matched, lambda x: x.isNotNull())).alias("pattern"))
    return (ratings.select("item_id", "rating").join(movies, "item_id")
            .groupBy("pattern", "rating").agg(F.count(F.lit(1)).cast("long").alias("n")))
