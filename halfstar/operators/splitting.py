"""Repeatable splits and exact samples.

Rows are ordered by a seeded md5 of their key (``'<seed>:<user_id>:<item_id>'``),
then by the key itself, and the first ``quota`` rows of each stratum are marked.
This gives the same rows on any partitioning and in any engine that can hash.

A global rank over billions of rows would sort everything in one stratum's
task. Instead the first hex digits of the hash form buckets of nearly equal
size. Counting rows per (stratum, bucket) is a small combining aggregate; a
running sum over that small table finds, for each stratum, the one bucket where
the quota runs out and how many of its rows are still needed. Only the rows of
those boundary buckets are ranked, which yields a cutoff key per stratum. The
final marking is then a map-only comparison against a handful of literals: the
full table is never shuffled for the split.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import exact_ceil, seeded_hash
from halfstar.session import cut_lineage

PAIR = ["user_id", "item_id"]
# Hex digits of the hash used as buckets when the caller fixes none. By default
# the number of buckets is about the square root of the row count, which
# balances the two small pieces of work: the per-bucket count table has about
# sqrt(n) rows per stratum, and a boundary bucket holds about sqrt(n) rows.
BUCKET_DIGITS = None
# Hex digits of the hash by which rows are counted before a sample is drawn.
SAMPLE_DIGITS = 4


def bucket_digits_for(n: int) -> int:
    """Hex digits giving about sqrt(n) buckets (at least 1 digit, at most 8)."""
    digits, buckets = 1, 16
    while buckets * buckets < n and digits < 8:
        digits, buckets = digits + 1, buckets * 16
    return digits


def mark_first_by_hash(df: DataFrame, seed: int | str, quota: Callable[[str], Column],
                       keys: list[str] | None = None, flag: str = "held_out",
                       by: str | None = None,
                       stratum_of: Callable[[DataFrame], Column] | None = None,
                       bucket_digits: int | None = BUCKET_DIGITS) -> DataFrame:
    """Add a boolean ``flag``: the row is among the first ``quota(n)`` of its stratum.

    The order is the seeded md5 of the ``keys`` columns, then the keys.
    ``quota`` maps the name of a long column holding the stratum size to a
    Column with the number of rows to mark. Strata are defined on one column
    ``by``: ``stratum_of`` receives the small table of row counts per
    (``by`` value, hash bucket), column ``_cnt``, and returns an expression of
    ``by`` giving the stratum. Without ``by`` there is one stratum.

    The input is written once with its hash; then one counting aggregate, one
    filter for the boundary buckets and the final map-only marking read it.
    """
    keys = keys or PAIR
    # The input is read several times below, so it is written once, with its
    # hash, under the shared checkpoint folder: later passes scan Parquet
    # instead of recomputing the input.
    # The hash is stored as its 16 bytes, half the length of its digits.
    hashed = cut_lineage(df.withColumn("_h", F.unhex(seeded_hash(seed, *keys))), "hashed").withColumn("_h", F.lower(F.hex("_h")))
    if bucket_digits is None:
        bucket_digits = bucket_digits_for(hashed.count())
    keyed = hashed.withColumn("_bucket", F.substring("_h", 1, bucket_digits))
    group = [by] if by else []
    # Rows per (by value, bucket): at most |by values| * 16**digits rows.
    grouped = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
    stratum = stratum_of(grouped) if stratum_of is not None else F.lit(0)
    counts = grouped.groupBy(stratum.alias("_stratum"), "_bucket").agg(F.sum("_cnt").alias("_cnt"))

    by_stratum = Window.partitionBy("_stratum")
    running = by_stratum.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boundaries = (counts
                  .withColumn("_n", F.sum("_cnt").over(by_stratum))
                  .withColumn("_need", quota("_n"))
                  .withColumn("_cum", F.sum("_cnt").over(running))
                  .filter((F.col("_cum") - F.col("_cnt") < F.col("_need")) & (F.col("_cum") >= F.col("_need")))
                  .select("_stratum", "_bucket", (F.col("_need") - (F.col("_cum") - F.col("_cnt"))).alias("_rest"))
                  .collect())
    grouped.unpersist()
    keyed = keyed.withColumn("_stratum", stratum)
    if not boundaries:
        return keyed.withColumn(flag, F.lit(False)).drop("_stratum", "_h", "_bucket")

    # Rank only the rows of each stratum's boundary bucket to find its cutoff key.
    def per_stratum(values: dict, otherwise: Column) -> Column:
        """CASE on the stratum: one literal per stratum, so the row's hash is
        computed once however many strata there are."""
        expr = otherwise
        for stratum_value, value in values.items():
            expr = F.when(F.col("_stratum") == F.lit(stratum_value), value).otherwise(expr)
        return expr

    boundary_bucket = per_stratum({b["_stratum"]: F.lit(b["_bucket"]) for b in boundaries},
                                  F.lit(None).cast("string"))
    rest = per_stratum({b["_stratum"]: F.lit(b["_rest"]) for b in boundaries}, F.lit(None).cast("long"))
    order = Window.partitionBy("_stratum").orderBy("_h", *keys)
    cutoffs = (keyed.filter(F.col("_bucket") == boundary_bucket)
               .withColumn("_rn", F.row_number().over(order))
               .filter(F.col("_rn") == rest)
               .select("_stratum", "_h", *keys)
               .collect())

    # A row is marked when (hash, keys) is at or before its stratum's cutoff key.
    key = F.struct(F.col("_h").alias("h"), *[F.col(k).alias(f"k{j}") for j, k in enumerate(keys)])
    cutoff = per_stratum(
        {c["_stratum"]: F.struct(F.lit(c["_h"]).alias("h"), *[F.lit(c[k]).alias(f"k{j}") for j, k in enumerate(keys)])
         for c in cutoffs},
        F.lit(None).cast(key_type(df, keys)))
    marked = F.coalesce(key <= cutoff, F.lit(False))
    return keyed.withColumn(flag, marked).drop("_stratum", "_h", "_bucket")


def key_type(df: DataFrame, keys: list[str]) -> str:
    """DDL type of the (hash, keys) struct used for cutoff comparisons."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<h:string," + ",".join(f"k{j}:{types[k]}" for j, k in enumerate(keys)) + ">"


def breaks_from_histogram(hist: DataFrame, rating: str = "rating", freq: str = "_freq") -> list[float]:
    """Distinct values among the minimum, the three quartiles and the maximum.

    Quartiles interpolate linearly between order statistics. ``hist`` has one
    row per rating value with its frequency; a frequency-weighted exact
    percentile over it equals the percentile over the rows, yet no task ever
    holds the ratings themselves.
    """
    row = hist.agg(
        F.min(rating).alias("lo"), F.max(rating).alias("hi"),
        F.percentile(F.col(rating), [0.25, 0.5, 0.75], F.col(freq)).alias("q"),
    ).collect()[0]
    if row["lo"] is None:
        return []
    return sorted({float(row["lo"]), *[float(x) for x in row["q"]], float(row["hi"])})


def rating_bin(breaks: list[float], rating: str = "rating") -> Column:
    """Bin number of a rating for the given breaks.

    Bins are ``(previous break, break]`` and the first also holds the minimum;
    a single distinct break gives one bin.
    """
    above = F.lit(0)
    for b in breaks:
        above = above + (F.col(rating) > F.lit(b)).cast("int")
    return F.greatest(F.lit(1), above)


def stratified_split(valid: DataFrame, p: float | str = "0.35", seed: int = 123,
                     rating: str = "rating", flag: str = "held_out") -> DataFrame:
    """Mark a rating-stratified share ``p`` of the rows as held out.

    The ratings are binned at their distinct quartile breaks; in each bin of
    ``n`` rows the first ``ceil(p * n)`` by seeded hash are held out, computed
    exactly on the decimal ``p``. Ten rows all rated 4.0 with p = 0.35 give four.
    The breaks come from the same counting pass as the bucket counts.
    """
    frac = Fraction(str(p))

    def bins(grouped: DataFrame) -> Column:
        hist = grouped.groupBy(rating).agg(F.sum("_cnt").alias("_freq"))
        return rating_bin(breaks_from_histogram(hist, rating), rating)

    return mark_first_by_hash(valid, seed, lambda n: exact_ceil(frac, n), flag=flag,
                              by=rating, stratum_of=bins)


def hash_sample(df: DataFrame, n: int, seed: int = 1, keys: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest seeded hash.

    Ties on the hash go by the key columns. Without replacement, repeatable, and
    independent of partitioning. Rows are first counted by the start of their hash;
    only those up to the start at which ``n`` is reached are written and ranked.
    """
    start = F.substring(seeded_hash(seed, *(keys or PAIR)), 1, SAMPLE_DIGITS)
    total = 0
    for last, count in sorted(df.groupBy(start.alias("start")).count().collect()):
        total += count
        if total >= n:
            df = df.filter(start <= last)
            break
    marked = mark_first_by_hash(df, seed, lambda c: F.least(F.col(c), F.lit(n)), keys=keys, flag="_take")
    return marked.filter(F.col("_take")).drop("_take")


def _known_flags(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``_item_known``/``_user_known``: the id occurs in ``train``."""
    items = train.select("item_id").distinct().withColumn("_item_known", F.lit(True))
    users = train.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    return rows.join(items, "item_id", "left").join(users, "user_id", "left")


def holdout_drop_cold(marked: DataFrame, flag: str = "held_out") -> DataFrame:
    """Inner train/test sets: held-out rows whose user or item never occurs in
    training are discarded.

    Item and user are tested separately against the rows not held out. Returns
    the input columns (without the flag) plus ``split`` = ``train``/``test``.
    """
    cols = [c for c in marked.columns if c != flag]
    train = marked.filter(~F.col(flag)).select(*cols)
    candidates = marked.filter(F.col(flag)).select(*cols)
    test = (candidates
            .join(train.select("item_id").distinct(), "item_id", "left_semi")
            .join(train.select("user_id").distinct(), "user_id", "left_semi"))
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.select(*cols).withColumn("split", F.lit("test"))))


def holdout_return_cold(marked: DataFrame, flag: str = "held_out",
                        kept: str = "holdout", returned: str = "development") -> DataFrame:
    """Outer development/holdout sets: no row is lost.

    A held-out row stays in the holdout only if its item and its user each occur
    among the rows not held out (tested against that set before any row
    returns); otherwise it goes back to development.
    """
    cols = [c for c in marked.columns if c != flag]
    rest = marked.filter(~F.col(flag)).select(*cols)
    candidates = _known_flags(rest, marked.filter(F.col(flag)).select(*cols))
    judged = candidates.select(
        *cols,
        F.when(F.col("_item_known").isNotNull() & F.col("_user_known").isNotNull(), F.lit(kept))
        .otherwise(F.lit(returned)).alias("split"))
    return rest.withColumn("split", F.lit(returned)).unionByName(judged)
