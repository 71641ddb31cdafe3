"""Hard negatives for contrastive training: near an anchor, but of another label.

Every anchor is held against all vectors by inner product. Its positives are
the nearest ones with its own label; the negatives of a positive are the
nearest with another label that score between a given share of the positive's
score and that score itself.

Vectors lie in parts, each part cut into buckets of similar length. An anchor
needs a least score, so

* a bucket is passed over if its longest vector cannot reach it;
* on each coordinate only a range of values is feasible: how far a vector of
  the bucket's length may turn from the anchor bounds each of its values. Every
  bucket holds sorted lists of its values, one for each coordinate. The
  anchor's ranges on its ``FOCUS`` largest coordinates are found there, and only
  vectors inside all of them are candidates;
* candidates are verified by their exact inner product. Where even the shortest
  of the lists leaves more than ``DENSE_SHARE`` of a bucket, whole buckets are
  verified by one matrix product, which costs less than the lists.

Neither changes the result. Anchors travel in blocks, so a task holds one part
and one block at a time, and a part returns a few rows for each anchor only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import cut_lineage

PART_ROWS = 8192
BLOCK_ANCHORS = 32_768
BUCKET_ROWS = 2048
FOCUS = 6
DENSE_SHARE = 0.25
ANCHORS_AT_ONCE = 512
LEAST = np.iinfo(np.int64).min


def _matrix(table: pa.Table, column: str, width: int = 0, fill: int = 0) -> np.ndarray:
    """A row for each of the column's lists, shorter ones filled up to the longest or to ``width``."""
    lists = pa.chunked_array(table.column(column).chunks, table.schema.field(column).type)
    sizes = pc.list_value_length(lists).to_numpy()
    out = np.full((len(sizes), max(width, int(sizes.max(initial=0)))), fill, np.int64)
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), place] = pc.list_flatten(lists).to_numpy()
    return out


def _matrices(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of both tables in equally wide matrices."""
    x = _matrix(anchors, "vector")
    y = _matrix(rows, "vector", x.shape[1])
    return _matrix(anchors, "vector", y.shape[1]), y


def _exact(x: np.ndarray, y: np.ndarray) -> np.dtype:
    """The quickest type in which all inner products of rows of ``x`` and ``y`` are exact."""
    most = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * max(x.shape[1], 1)
    return np.dtype(np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64)


class Bucket:
    """Vectors of similar length, with their values sorted by coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.longest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
        self.order = np.argsort(vectors, axis=0)
        self.lists = np.take_along_axis(vectors, self.order, axis=0)

    def feasible(self, anchors: np.ndarray, least: np.ndarray, focus: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest value that each focus coordinate may have in a vector scoring at least ``least``."""
        length = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1))
        scale = length * self.longest
        turn = np.arccos(np.clip(np.divide(least, scale, out=np.full(len(scale), -1.0), where=scale > 0), -1, 1))[:, None]
        values = np.take_along_axis(anchors, focus, axis=1) / np.maximum(length, 1e-300)[:, None]
        angle = np.arccos(np.clip(values, -1, 1))
        low, high = np.cos(np.minimum(angle + turn, np.pi)), np.cos(np.maximum(angle - turn, 0))
        # A little wider, so that rounding loses nothing.
        return np.floor(low * self.longest - 1e-6 * self.longest), np.ceil(high * self.longest + 1e-6 * self.longest)

    def search(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``anchor, row, score`` of every vector that scores at least its anchor's ``least``."""
        reach = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1)) * self.longest * (1 + 1e-9)
        able = np.flatnonzero(least <= reach)
        if not len(able) or not len(self.vectors):
            return
        focus = np.argsort(-np.abs(anchors[able]), axis=1)[:, :FOCUS]
        low, high = self.feasible(anchors[able], least[able], focus)
        begin, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for c in np.unique(focus):
            at = focus == c
            begin[at] = np.searchsorted(self.lists[:, c], low[at])
            end[at] = np.searchsorted(self.lists[:, c], high[at], side="right")
        shortest = (end - begin).argmin(axis=1)
        left = (end - begin)[np.arange(len(able)), shortest]
        dense = left > DENSE_SHARE * len(self.vectors)
        for k in np.flatnonzero(~dense & (left > 0)).tolist():
            s, anchor = shortest[k], able[k]
            rows = self.order[begin[k, s]:end[k, s], focus[k, s]]
            values = self.vectors[rows[:, None], focus[k]]
            rows = rows[((values >= low[k]) & (values <= high[k])).all(axis=1)]
            score = self.vectors[rows] @ anchors[anchor]
            keep = score >= least[anchor]
            yield np.full(int(keep.sum()), anchor), rows[keep], score[keep]
        whole = able[dense]
        kind = _exact(anchors, self.vectors)
        for start in range(0, len(whole), ANCHORS_AT_ONCE):
            some = whole[start:start + ANCHORS_AT_ONCE]
            scores = anchors[some].astype(kind) @ self.vectors.T.astype(kind)
            x, y = np.nonzero(scores >= least[some].astype(kind)[:, None])
            yield some[x], y, scores[x, y].astype(np.int64)


def _buckets(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, Bucket]]:
    """Row numbers and bucket, the longest vectors first."""
    order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=1), kind="stable")
    for start in range(0, len(order), BUCKET_ROWS):
        rows = order[start:start + BUCKET_ROWS]
        yield rows, Bucket(vectors[rows])


def first_ranked(group: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` of each group: highest score, then smallest id."""
    order = np.lexsort((ids, -score, group))
    sorted_group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < n]


def _positives(anchors: pa.Table, rows: pa.Table, n: int) -> pa.Table:
    """Each anchor's best rows with its own label in one part."""
    queries, vectors = _matrices(anchors, rows)
    ids, query_ids = rows.column("id").to_numpy(), anchors.column("id").to_numpy()
    labels, query_labels = rows.column("label").to_numpy(), anchors.column("label").to_numpy()
    by_label, by_query = np.argsort(labels, kind="stable"), np.argsort(query_labels, kind="stable")
    out = [np.zeros((3, 0), np.int64)]
    for label in np.intersect1d(labels, query_labels):
        mine = by_label[np.searchsorted(labels[by_label], label):np.searchsorted(labels[by_label], label, side="right")]
        asking = by_query[np.searchsorted(query_labels[by_query], label):np.searchsorted(query_labels[by_query], label, side="right")]
        best, least = np.zeros((3, 0), np.int64), np.full(len(asking), LEAST)
        for places, bucket in _buckets(vectors[mine]):
            for k, row, score in bucket.search(queries[asking], least):
                found = np.stack([k, score, mine[places[row]]])
                best = np.concatenate([best, found[:, ids[found[2]] != query_ids[asking[k]]]], axis=1)
            best = best[:, first_ranked(best[0], best[1], ids[best[2]], n)]
            # Who has n rows already needs no lower score.
            full = np.bincount(best[0], minlength=len(asking)) == n
            worst = np.full(len(asking), np.iinfo(np.int64).max)
            np.minimum.at(worst, best[0], best[1])
            least = np.where(full, worst, LEAST)
        out.append(np.stack([query_ids[asking[best[0]]], ids[best[2]], best[1]]))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(out, axis=1))))


def _negatives(anchors: pa.Table, rows: pa.Table, n: int, least_percent: int) -> pa.Table:
    """For each positive of an anchor its best allowed rows with another label in one part."""
    queries, vectors = _matrices(anchors, rows)
    ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    query_ids, query_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    # No positive that scores below 0 can have negatives, as they would have to score more than it does.
    positives = _matrix(anchors, "positive_scores", fill=-1)
    floors = np.where(positives >= 0, -(-positives * least_percent // 100), np.iinfo(np.int64).max)
    least = floors.min(axis=1, initial=np.iinfo(np.int64).max)
    best = np.zeros((4, 0), np.int64)
    for places, bucket in _buckets(vectors):
        parts = [best]
        for k, row, score in bucket.search(queries, least):
            row = places[row]
            other = labels[row] != query_labels[k]
            k, row, score = k[other], row[other], score[other]
            for p in range(positives.shape[1]):
                allowed = (score >= floors[k, p]) & (score <= positives[k, p])
                parts.append(np.stack([k[allowed], np.full(int(allowed.sum()), p), score[allowed], row[allowed]]))
        best = np.concatenate(parts, axis=1)
        best = best[:, first_ranked(best[0] * positives.shape[1] + best[1], best[2], ids[best[3]], n)]
    return pa.table({"anchor_id": query_ids[best[0]], "positive_score": positives[best[0], best[1]],
                     "negative_id": ids[best[3]], "negative_score": best[2]})


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _best(found: DataFrame, group: list[str], score: str, by: str, n: int) -> DataFrame:
    """The first ``n`` of each group with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), by)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id``, ``label`` and ``vector``, whole numbers whose inner
    products fit 64 bits; ``is_anchor`` is a condition on ``id``. An anchor's
    positives are the ``positives`` best other rows of its label. Each gives
    the best ``negatives`` rows of other labels that score at most what it does
    and at least ``least_percent`` of that. Equal scores go by the smaller id.

    Rows with a null id, label or vector take no part. Of rows that repeat an
    id the one with the smallest label, then vector, counts. A vector shorter
    than others is taken to end in zeros. An empty table gives an empty result.
    """
    usable = vectors.select("id", "label", "vector").dropna()
    rows = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    rows = cut_lineage(rows, "vectors")
    anchors = rows.filter(is_anchor)
    parts, blocks = rows.count() // PART_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1

    def dealt(table: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in its own part or block, once for all of the other side."""
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(asking: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return (dealt(asking, "block", blocks, "part", parts).groupBy("part", "block")
                .cogroup(dealt(rows, "part", parts, "block", blocks).groupBy("part", "block")).applyInArrow(function, schema))

    near = search(anchors, lambda a, r: _positives(a, r, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = cut_lineage(_best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    hard = search(cut_lineage(anchors.join(scores, "id"), "anchors"), lambda a, r: _negatives(a, r, negatives, least_percent),
                  "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    hard = _best(hard, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
