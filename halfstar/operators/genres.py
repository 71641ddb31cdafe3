"""Genre analysis: flags, per-genre means, box statistics and a regression tree.

The five main genres become 0/1 flags by exact substring match on the
pipe-separated genre text. Statistics are computed from *histograms*: ratings
take few distinct values, so counting rows per (genre, flag, rating) is a small
combining aggregate, and exact quartiles, whiskers and outlier counts follow
from it without any task holding the ratings themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import MAIN_GENRES, genre_flag_name, genre_flags

# Genres compared in the box statistics (Adventure is left out of that view).
BOX_GENRES = ["Action", "Comedy", "Drama", "Thriller"]


def label_flags(enriched: DataFrame, labels: Sequence[str] = MAIN_GENRES) -> DataFrame:
    """Add a 0/1 flag per genre label; null genres give 0."""
    return enriched.withColumns(genre_flags("genres", labels))


def label_means(flagged: DataFrame, labels: Sequence[str] = MAIN_GENRES) -> DataFrame:
    """One row: ``avg_<genre>`` = sum(rating * flag) / sum(flag), and ``avg_all``.

    A genre no row carries gives null, not an error.
    """
    aggs = []
    for lbl in labels:
        flag = F.col(genre_flag_name(lbl))
        aggs.append(F.try_divide(F.sum(F.col("rating") * flag), F.sum(flag).cast("double"))
                    .alias("avg_" + lbl.lower()))
    aggs.append(F.avg("rating").alias("avg_all"))
    return flagged.agg(*aggs)


def label_box_stats(flagged: DataFrame, labels: Sequence[str] = BOX_GENRES) -> DataFrame:
    """Box-plot statistics of rating by genre and flag value.

    ``q1``, ``median``, ``q3`` interpolate linearly between order statistics;
    whiskers are the most extreme ratings within 1.5 IQR of the box, and
    ``n_outliers`` counts rows beyond them.
    """
    stacked = flagged.select(
        "rating",
        F.explode(F.array(*[F.struct(F.lit(lbl).alias("genre"), F.col(genre_flag_name(lbl)).alias("flag"))
                            for lbl in labels])).alias("g"))
    hist = (stacked.groupBy(F.col("g.genre").alias("genre"), F.col("g.flag").alias("flag"), "rating")
            .agg(F.count(F.lit(1)).alias("freq")))
    box = (hist.groupBy("genre", "flag")
           .agg(F.sum("freq").cast("long").alias("n"),
                F.percentile(F.col("rating"), [0.25, 0.5, 0.75], F.col("freq")).alias("q"))
           .select("genre", "flag", "n",
                   F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    fenced = box.withColumns({
        "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    joined = hist.join(fenced, ["genre", "flag"])
    inside = (F.col("rating") >= F.col("_lo")) & (F.col("rating") <= F.col("_hi"))
    return (joined.groupBy("genre", "flag", "n", "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("rating"))).alias("lower_whisker"),
                 F.max(F.when(inside, F.col("rating"))).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when(~inside, F.col("freq"))), F.lit(0)).cast("long").alias("n_outliers"))
            .select("genre", F.col("flag").cast("int").alias("flag"), "n", "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", "n_outliers"))


def _sse(cells: list[dict]) -> tuple[int, float]:
    n = sum(c["n"] for c in cells)
    s = sum(c["s"] for c in cells)
    ss = sum(c["ss"] for c in cells)
    return n, (ss - s * s / n) if n else 0.0


def grow_tree(cells: list[dict], features: Sequence[str], min_split: int = 20, min_bucket: int = 7,
              max_depth: int = 30, cp: float = 0.01) -> list[list[tuple[str, int]]]:
    """Greedy least-squares tree over aggregated cells of binary features.

    ``cells`` are rows with the feature values and the cell's ``n``, ``s`` (sum)
    and ``ss`` (sum of squares). A node splits on the feature giving the largest
    drop in squared error (ties: the earlier feature) only if it has at least
    ``min_split`` rows, each child at least ``min_bucket``, the depth stays
    within ``max_depth`` and the drop is at least ``cp`` times the root's
    squared error. Returns the leaves as lists of (feature, value) conditions.
    """
    _, root_sse = _sse(cells)
    threshold = cp * root_sse
    leaves: list[list[tuple[str, int]]] = []

    def visit(conds: list[tuple[str, int]], node_cells: list[dict], depth: int) -> None:
        n, sse = _sse(node_cells)
        best = None
        if n >= min_split and depth < max_depth:
            for f in features:
                left = [c for c in node_cells if c[f] == 0]
                right = [c for c in node_cells if c[f] == 1]
                n_l, sse_l = _sse(left)
                n_r, sse_r = _sse(right)
                if n_l < min_bucket or n_r < min_bucket:
                    continue
                drop = sse - sse_l - sse_r
                if best is None or drop > best[0]:
                    best = (drop, f, left, right)
        if best is None or best[0] < threshold or best[0] <= 0:
            leaves.append(conds)
            return
        _, f, left, right = best
        visit(conds + [(f, 0)], left, depth + 1)
        visit(conds + [(f, 1)], right, depth + 1)

    visit([], cells, 0)
    return leaves


def _path_text(conds: list[tuple[str, int]]) -> str:
    return " AND ".join(f"{f}={v}" for f, v in conds) if conds else "root"


def label_tree(flagged: DataFrame, labels: Sequence[str] = MAIN_GENRES, min_split: int = 20,
               min_bucket: int = 7, max_depth: int = 30, cp: float = 0.01) -> DataFrame:
    """Regression tree of rating on the genre flags; one row per leaf.

    The rows are reduced by one aggregate to the count, sum and sum of squares
    of each flag combination (at most 2**5 cells), which is all a least-squares
    tree on binary features needs. The tree is grown on those cells, then each
    row is assigned its leaf by one ``CASE`` expression and the leaves' ``n``
    and ``mean`` are aggregated by Spark. Columns: ``path``, ``n``, ``mean``.
    """
    features = [genre_flag_name(lbl) for lbl in labels]
    cells = [r.asDict() for r in flagged.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.sum(F.col("rating") * F.col("rating")).alias("ss")).collect()]
    leaves = grow_tree(cells, features, min_split, min_bucket, max_depth, cp)
    path: Column = F.lit(None).cast("string")
    for conds in reversed(leaves):
        cond = F.lit(True)
        for f, v in conds:
            cond = cond & (F.col(f) == F.lit(v))
        path = F.when(cond, F.lit(_path_text(conds))).otherwise(path)
    return (flagged.select(path.alias("path"), "rating")
            .groupBy("path").agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("rating").alias("mean")))
