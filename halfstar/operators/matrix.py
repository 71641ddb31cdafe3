"""The centred user-by-item rating matrix, kept sparse.

The low-rank model factorizes a matrix with one row per user and one column per
item, holding centred ratings in rated cells and zeros elsewhere. It is never
materialized densely: the rated cells stay a long ``(user_id, item_id, value)``
table and become one sparse vector per user only when handed to the solver.

Per-item statistics (support counts and means) are grouped aggregates joined
back on the key, not windows: a window partitioned by item would put a movie
holding a third of all ratings into a single task, while an aggregate combines
map-side and the join is split by adaptive skew handling. A user has at most one
cell for each item, so per-user statistics are windows, which move each cell once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cells of a wide table that a task lays out at a time.
WIDE_CELLS = 4_000_000


def min_support_filter(train: DataFrame, m: int = 15) -> DataFrame:
    """Keep items with at least ``m`` rows, then users with at least ``m`` of the rest.

    One pass only: an item may end below ``m`` once users are removed. A user's
    rows, at most one for each item, are brought together once and counted there.
    """
    items = (train.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= m).select("item_id"))
    kept = train.join(items, "item_id", "left_semi")
    return (kept.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
            .filter(F.col("_n") >= m).select(*train.columns))


def double_center(cells: DataFrame, value: str = "rating") -> DataFrame:
    """Subtract each item's mean, then each user's mean of the result.

    Means are over observed cells only, so each user's centred values sum to
    zero. Returns ``user_id, item_id, value``.
    """
    item_means = cells.groupBy("item_id").agg(F.avg(value).alias("_item_mean"))
    v1 = cells.join(item_means, "item_id").select(
        "user_id", "item_id", (F.col(value) - F.col("_item_mean")).alias("_v1"))
    user_mean = F.avg("_v1").over(Window.partitionBy("user_id"))
    return v1.select("user_id", "item_id", (F.col("_v1") - user_mean).alias("value"))


def dense_index(spark: SparkSession, keys: DataFrame, key: str, index: str = "index") -> DataFrame:
    """Number the distinct keys 0, 1, ... in ascending order.

    A range-partitioned sort followed by ``zipWithIndex``, which offsets each
    partition by the sizes of the ones before it; no single task sees all keys.
    """
    ordered = keys.select(key).distinct().orderBy(key)
    schema = T.StructType([T.StructField(key, T.LongType(), False), T.StructField(index, T.IntegerType(), False)])
    rdd = ordered.rdd.zipWithIndex().map(lambda t: (t[0][0], int(t[1])))
    return spark.createDataFrame(rdd, schema)


def sparse_rows(centred: DataFrame, item_index: DataFrame | None = None, n_items: int | None = None) -> DataFrame:
    """One sparse row per user: ``user_id, indices, values, n_items``.

    Items are indexed by ascending ``item_id`` among the distinct items of the
    input; ``indices`` ascend and ``values`` follow them; ``n_items`` is the
    number of indexed items (the row length). Unrated cells are implicit zeros.
    A user's row holds at most one entry per item, which bounds the collected
    list by the number of columns.
    """
    spark = centred.sparkSession
    if item_index is None:
        item_index = dense_index(spark, centred, "item_id")
    if n_items is None:
        n_items = item_index.agg(F.count(F.lit(1)).cast("int").alias("n")).collect()[0]["n"]
    entries = centred.join(item_index, "item_id").select(
        "user_id", F.struct(F.col("index").alias("i"), F.col("value").alias("v")).alias("e"))
    return (entries.groupBy("user_id").agg(F.sort_array(F.collect_list("e")).alias("es"))
            .select("user_id",
                    F.col("es.i").cast(T.ArrayType(T.IntegerType())).alias("indices"),
                    F.col("es.v").cast(T.ArrayType(T.DoubleType())).alias("values"),
                    F.lit(n_items).cast("int").alias("n_items")))


def validate_no_duplicate_cells(cells: DataFrame) -> None:
    """Raise when a (user, item) cell occurs twice; merge duplicates first."""
    dup = cells.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"(user_id, item_id) = ({dup[0]['user_id']}, {dup[0]['item_id']}) occurs more than once")


def pivot_ratings(cells: DataFrame, item_ids: Sequence[int], value: str = "rating",
                  merge_duplicates: bool = False) -> DataFrame:
    """Wide table: one row per user, one column per listed item, null where unrated.

    The item list is explicit, so the wide schema is bounded by the caller and
    Spark skips the extra job of discovering pivot values. Columns are named by
    the decimal item id. Duplicate cells raise unless ``merge_duplicates``
    (then the largest value wins).

    Only rated cells are shuffled: a user's cells are gathered with their column
    numbers, and each task lays them out as wide rows, some at a time. One
    expression per column would take Spark's optimizer hours for many thousands.
    """
    if not merge_duplicates:
        validate_no_duplicate_cells(cells)
    ids = [int(i) for i in item_ids]
    columns = cells.sparkSession.createDataFrame(list(enumerate(ids)), "at int, item_id long")
    placed = cells.join(columns, "item_id").groupBy("user_id", "at").agg(F.max(value).cast("double").alias("v"))
    rows = placed.groupBy("user_id").agg(F.collect_list(F.struct("at", "v")).alias("cells"))
    wide = T.StructType([T.StructField("user_id", T.LongType()), *[T.StructField(str(i), T.DoubleType()) for i in ids]])
    return rows.select("user_id", "cells.at", "cells.v").mapInArrow(_wide_rows(ids), wide)


def _wide_rows(ids: list[int]) -> Callable:
    """An Arrow function laying out ``user_id, at, v`` as a row with a column for each id.

    Built here so that it travels to the Python workers by value.
    """
    names = ["user_id", *map(str, ids)]
    step = max(1, WIDE_CELLS // max(len(ids), 1))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                at, v = part.column("at"), part.column("v").flatten()
                row = np.repeat(np.arange(part.num_rows), at.value_lengths().to_numpy(zero_copy_only=False))
                place = (at.flatten().to_numpy(zero_copy_only=False), row)
                values, empty = np.zeros((len(ids), part.num_rows)), np.ones((len(ids), part.num_rows), dtype=bool)
                values[place] = v.fill_null(0.0).to_numpy(zero_copy_only=False)
                empty[place] = v.is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [part.column("user_id"), *[pa.array(x, mask=m) for x, m in zip(values, empty)]], names)

    return lay_out


def unpivot_ratings(wide: DataFrame, id_column: str = "user_id", value: str = "value") -> DataFrame:
    """Long ``(user_id, item_id, value)`` rows from a wide table; gaps are dropped.

    Every column other than ``id_column`` names an item by its decimal id; the
    names become ``item_id`` as integers. A row's values are gathered into one
    array and exploded, so the plan and the work for a row grow in proportion to
    the columns, of which there may be many thousands.
    """
    value_cols = [c for c in wide.columns if c != id_column]
    if not value_cols:
        return wide.sparkSession.createDataFrame([], f"user_id long, item_id long, `{value}` double")
    values = F.expr("array(" + ",".join(f"CAST(`{c}` AS DOUBLE)" for c in value_cols) + ")")
    ids = F.split(F.lit(",".join(value_cols)), ",").cast("array<bigint>")
    return (wide.select(F.col(id_column).alias("user_id"), F.posexplode(values).alias("at", value))
            .filter(F.col(value).isNotNull())
            .select("user_id", F.get(ids, F.col("at")).alias("item_id"), value))
