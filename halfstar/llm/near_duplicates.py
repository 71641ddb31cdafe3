"""Groups of near-duplicate documents by minwise hashing.

Two documents are near duplicates if they share at least ``SIMILARITY`` of
their five-word shingles, either weighted by how often they occur or each
counted once. So neither a line that one of them repeats parts two documents,
nor a few new words in two that consist of the same repeated line. Groups are
the connected components of that relation; each is named by its smallest
document id.

1. Every text gets a ProbMinHash signature. Each distinct shingle is a Poisson
   process whose arrivals fall on random places of the signature; its rate is
   its weight, and a place keeps the shingle that arrives first. Two signatures
   agree in a place with the texts' probability Jaccard similarity, which is
   never below the weighted one that decides about a pair. A shingle stops as
   soon as it can no longer be first anywhere, so long texts cost little more
   than reading them. A text that repeats shingles gets a second signature, in
   which all weights are one.
2. Exact copies are folded into one representative first.
3. Bands of the signature put representatives into buckets. Each bucket links
   its members to the one with the smallest id, so a bucket of any size gives
   no more candidates than it has members.
4. Candidates are verified on all their shingles.
5. Links are contracted to components by joins and grouped minima.
6. In buckets that still hold several components, every member outside the
   largest one is compared with all others, so no pair that shares a bucket is
   left out. Large buckets are cut into blocks, and a task compares two blocks
   at a time by a matrix product of their shingle sets.

A text of fewer than five words is one shingle. A null text or one without
words resembles nothing and is its own group. Rows that repeat an id are one
document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import id_and_text
from halfstar.llm.words import hash_words, mix, ngrams, slices
from halfstar.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the least similarity misses all bands with a chance of 6 in 100,000.
BANDS, ROWS = 32, 6
PLACES = BANDS * ROWS
ARRIVALS_AT_ONCE = 8
# Bytes of shingle sets in a block, with so many added for each set, and cells of a matrix held at once.
BLOCK_BYTES, SET_BYTES = 4_000_000, 2_000
CELLS = 4_000_000


def _shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document: owner, hash, and how often they occur."""
    codes, offsets = ngrams(hash_words(text), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
    return owner[first], codes[first], np.diff(first, append=len(codes))


def signatures(owner: np.ndarray, codes: np.ndarray, weights: np.ndarray, documents: int) -> np.ndarray:
    """A row of ``PLACES`` shingle hashes for each document."""
    earliest = np.full((documents, PLACES), np.inf)
    kept = np.zeros(documents * PLACES, np.uint64)
    flat = earliest.reshape(-1)
    time, arrival, at_once = np.zeros(len(codes)), 0, 1
    while len(codes):
        turn = np.arange(arrival + 1, arrival + at_once + 1, dtype=np.uint64)
        random = mix(codes[:, None] + turn * np.uint64(0xD1B54A32D192ED03))
        # The upper half of the bits gives the waiting time, the lower half the place.
        waits = -np.log(((random >> np.uint64(32)) + 0.5) / 2**32) / weights[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        place = (owner[:, None] * PLACES + ((random & np.uint64(0xFFFFFFFF)) % np.uint64(PLACES)).astype(np.int64))
        place, when = place.ravel(), times.ravel()
        better = np.flatnonzero(when < flat[place])
        place, when = place[better], when[better]
        np.minimum.at(flat, place, when)
        won = when == flat[place]
        kept[place[won]] = codes[better[won] // at_once]
        alive = times[:, -1] < earliest.max(axis=1)[owner]
        owner, codes, weights, time = owner[alive], codes[alive], weights[alive], times[alive, -1]
        arrival, at_once = arrival + at_once, ARRIVALS_AT_ONCE
    return kept.reshape(documents, PLACES)


def _bands(signature: np.ndarray) -> np.ndarray:
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + signature[:, row::ROWS])
    return out.view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, bands`` of every document with a word; equal texts have equal ``copy``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                owner, codes, times = _shingles(part.column("text"))
                full, owner = np.unique(owner, return_inverse=True)
                bands = _bands(signatures(owner, codes, times, len(full)))
                repeats = np.unique(owner[times > 1])
                chosen = np.isin(owner, repeats)
                once = _bands(signatures(np.searchsorted(repeats, owner[chosen]), codes[chosen], np.ones(chosen.sum()), len(repeats)))
                # The second signature adds the bands in which it differs.
                other, band = np.nonzero(once != bands[repeats])
                place = np.concatenate([np.repeat(np.arange(len(full)), BANDS), repeats[other]])
                order = np.argsort(place, kind="stable")
                ends = np.searchsorted(place[order], np.arange(len(full) + 1))
                found = np.concatenate([bands.ravel(), once[other, band]])[order]
                rows = part.take(pa.array(full))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("copy"), lists], ["doc_id", "copy", "bands"])

    texts = id_and_text(docs).withColumn("copy", F.unhex(F.md5("text")))
    return texts.mapInArrow(run, "doc_id bigint, copy binary, bands array<bigint>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles, again``: sorted 32-bit hashes of the distinct shingles, and of each further occurrence."""
    def packed(owner: np.ndarray, codes: np.ndarray, documents: int) -> pa.Array:
        short, ends = (codes >> np.uint64(32)).astype("<u4"), np.searchsorted(owner, np.arange(documents + 1))
        return pa.array([np.unique(short[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                owner, codes, times = _shingles(part.column("text"))
                further = np.repeat(np.arange(len(codes)), times - 1)
                turn = np.arange(len(further)) - np.searchsorted(further, further) + 1
                again = mix(codes[further] + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), packed(owner, codes, part.num_rows), packed(owner[further], again, part.num_rows)],
                    ["doc_id", "shingles", "again"])

    return docs.mapInArrow(run, "doc_id bigint, shingles binary, again binary")


def _unpacked(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), "<u4") for s in column]


def _are_similar(shared: np.ndarray, again: np.ndarray, sizes: np.ndarray, sizes_again: np.ndarray) -> np.ndarray:
    """Whether enough is shared of the distinct shingles or of all; sizes are those of both sides together."""
    return (shared >= SIMILARITY * (sizes - shared)) | (shared + again >= SIMILARITY * (sizes + sizes_again - shared - again))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) that are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for left, right in (("x", "y"), ("x_again", "y_again")):
                both = list(zip(_unpacked(batch.column(left)), _unpacked(batch.column(right))))
                counts.append((np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in both], np.int64),
                               np.array([len(x) + len(y) for x, y in both], np.int64)))
            (shared, sizes), (again, sizes_again) = counts
            yield batch.select(["a", "b"]).filter(pa.array(_are_similar(shared, again, sizes, sizes_again), pa.bool_()))

    both = pairs.join(sets.toDF("a", "x", "x_again"), "a").join(sets.toDF("b", "y", "y_again"), "b")
    return both.select("a", "b", "x", "y", "x_again", "y_again").mapInArrow(run, "a bigint, b bigint")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs of each bucket's members with the smallest of them."""
    least = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    return buckets.join(least, "bucket").filter("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node of ``edges`` (``u, v``) is tied to one other, which is tied to none."""
    ends = edges.select("u", F.lit(1).alias("tied")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("u").agg(F.sum("tied").alias("ties"), F.min("tied").alias("least")).filter(
        "ties > 1 or (ties = 1 and least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``doc_id, group_id`` of every end of ``links`` (``a, b``): the smallest id it is connected to.

    Alternately ties each node's larger and smaller neighbours to the least of
    them, until all components are stars.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = cut_lineage(small.select("u", F.col("m").alias("v"))
                            .union(small.filter("v != m").select(F.col("v"), "m")).distinct(), "links")
    return edges.toDF("doc_id", "group_id").union(edges.select("v", "v").distinct())


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each set numbered in ``left`` shares with each in ``right``, and the sizes of both together."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What only one set holds is in no intersection.
    common = held > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width, shared = max(CELLS // len(sets), 1), np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), min(width, int(common.sum()) - start)), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        shared += holds[left] @ holds[right].T
    return shared, sizes[left][:, None] + sizes[right]


def similar_pairs(sets: list[np.ndarray], again: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All similar pairs of a document numbered in ``left`` and one in ``right``."""
    shared, sizes = _overlaps(sets, left, right)
    shared_again, sizes_again = _overlaps(again, left, right)
    x, y = np.nonzero(_are_similar(shared, shared_again, sizes, sizes_again))
    return left[x], right[y]


def _link_blocks(table: pa.Table) -> pa.Table:
    """Links between the components that two blocks of a bucket hold: each to the smallest it is tied to."""
    sets, again = _unpacked(table.column("shingles")), _unpacked(table.column("again"))
    left, right = (np.flatnonzero(table.column(side).to_numpy()) for side in ("is_left", "is_right"))
    groups, member = np.unique(table.column("group_id").to_numpy(), return_inverse=True)
    x, y = (member[side] for side in similar_pairs(sets, again, left, right))
    least, before = np.arange(len(groups)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, x, before[y])
        np.minimum.at(least, y, before[x])
    tied = least != np.arange(len(groups))
    return pa.table({"a": groups[least[tied]], "b": groups[tied]})


def _links_left(buckets: DataFrame, grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: what ties the components (``grouped``) that share a bucket, from all pairs of their members."""
    size = F.octet_length("shingles") + F.octet_length("again") + F.lit(float(SET_BYTES))
    named = (buckets.join(grouped, "doc_id", "left").join(sets.select("doc_id", size.alias("size")), "doc_id")
             .withColumn("group_id", F.coalesce("group_id", "doc_id")))
    parts = named.groupBy("bucket", "group_id").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"),
        *(F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"x{i}") for i in (0, 1)))
    # Two members have been compared already.
    mixed = parts.groupBy("bucket").agg(
        F.max(F.struct("size", "group_id")).alias("largest"), F.sum("size").alias("size"), F.sum("n").alias("n"),
        F.count("*").alias("groups"), F.bit_xor("x0").alias("x0"), F.bit_xor("x1").alias("x1")).filter("groups > 1 and n > 2")
    # Buckets with the same members are searched once.
    mixed = mixed.groupBy("n", "x0", "x1").agg(F.min(F.struct(
        "bucket", F.col("largest.group_id").alias("main"),
        F.ceil((F.col("size") - F.col("largest.size")) / BLOCK_BYTES).cast("int").alias("lefts"),
        F.ceil(F.col("size") / BLOCK_BYTES).cast("int").alias("rights"))).alias("m")).select("m.*")
    cells = F.expr("""if(lefts * rights = 1, array(struct(0 as i, 0 as j, group_id != main as is_left, true as is_right)), concat(
        if(group_id != main, transform(sequence(0, rights - 1), j ->
            struct(cast(pmod(xxhash64(doc_id), lefts) as int) as i, j as j, true as is_left, false as is_right)), array()),
        transform(sequence(0, lefts - 1), i ->
            struct(i as i, cast(pmod(xxhash64(doc_id), rights) as int) as j, false as is_left, true as is_right))))""")
    placed = named.drop("size").join(mixed, "bucket").select("doc_id", "group_id", "bucket", F.explode(cells).alias("cell"))
    return (placed.select("doc_id", "group_id", "bucket", "cell.*").join(sets, "doc_id").drop("doc_id")
            .groupBy("bucket", "i", "j").applyInArrow(_link_blocks, "a bigint, b bigint"))


def group(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id`` of every document, one row each."""
    signed = cut_lineage(sign(docs), "signatures")
    copies = cut_lineage(signed.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                         .filter("n > 1").drop("n"), "copies")
    repeats = cut_lineage(signed.select("doc_id", "copy").join(copies, "copy").filter("doc_id != first")
                          .select("doc_id", "first").distinct(), "repeats")
    buckets = signed.join(repeats, "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = cut_lineage(buckets.join(shared, "bucket").distinct(), "buckets")
    wanted = cut_lineage(buckets.select("doc_id").distinct(), "members")
    sets = cut_lineage(_shingle_sets(id_and_text(docs).join(wanted, "doc_id", "left_semi")), "shingles")

    links = cut_lineage(_verified(_candidates(buckets), sets), "verified")
    grouped = components(links)
    left = cut_lineage(_links_left(buckets, grouped, sets), "links-left")
    if not left.isEmpty():
        grouped = components(links.union(left))
    named = repeats.toDF("doc_id", "first").join(grouped.toDF("first", "group_id"), "first", "left") \
        .select("doc_id", F.coalesce("group_id", "first").alias("group_id"))
    known = grouped.union(named)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().join(known, "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id")))
