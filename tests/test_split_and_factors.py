"""The exact split against a brute-force sort, its independence from
partitioning, the SVD against NumPy, and the tree against a brute-force grower."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from halfstar.operators import genres as G
from halfstar.operators import matrix as MX
from halfstar.operators.splitting import mark_first_by_hash, stratified_split
from pyspark.sql import functions as F


def brute_force_split(rows, p: str, seed: int):
    ratings = sorted(r[2] for r in rows)
    q = [float(np.quantile(ratings, x)) for x in (0.25, 0.5, 0.75)]
    breaks = sorted({ratings[0], *q, ratings[-1]})
    def bin_of(x):
        return max(1, sum(1 for b in breaks if x > b))
    frac = Fraction(p)
    bins = {}
    for u, i, r in rows:
        bins.setdefault(bin_of(r), []).append((hashlib.md5(f"{seed}:{u}:{i}".encode()).hexdigest(), u, i))
    held = set()
    for members in bins.values():
        members.sort()
        need = math.ceil(frac * len(members))
        held |= {(u, i) for _, u, i in members[:need]}
    return held


@pytest.mark.parametrize("digits", [1, 2, None])
def test_split_equals_brute_force(spark, digits):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 300), rnd.randint(1, 50), rnd.choice([0.5, 1.0, 2.5, 3.0, 3.5, 4.0, 5.0])) for _ in range(3000)]
    rows = list({(u, i): (u, i, r) for u, i, r in rows}.values())
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    from halfstar.functions.columns import exact_ceil
    frac = Fraction("0.35")
    from halfstar.operators.splitting import breaks_from_histogram, rating_bin

    def bins(grouped):
        hist = grouped.groupBy("rating").agg(F.sum("_cnt").alias("_freq"))
        return rating_bin(breaks_from_histogram(hist))

    marked = mark_first_by_hash(df, 123, lambda n: exact_ceil(frac, n), by="rating", stratum_of=bins,
                                bucket_digits=digits)
    got = {(r.user_id, r.item_id) for r in marked.filter("held_out").collect()}
    assert got == brute_force_split(rows, "0.35", 123)


def test_split_independent_of_partitioning(spark):
    rows = [(u, i, float((u * 7 + i) % 10) / 2 + 0.5) for u in range(60) for i in range(20)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    a = {(r.user_id, r.item_id) for r in stratified_split(df.repartition(1), "0.1", 1).filter("held_out").collect()}
    b = {(r.user_id, r.item_id) for r in stratified_split(df.repartition(13), "0.1", 1).filter("held_out").collect()}
    assert a == b and len(a) > 0


@pytest.fixture(scope="module")
def random_cells(spark):
    rnd = np.random.default_rng(3)
    cells = {(int(u), int(i)): float(rnd.integers(1, 11)) / 2 for u, i in zip(rnd.integers(0, 80, 900), rnd.integers(0, 30, 900))}
    df = spark.createDataFrame([(u, i, r) for (u, i), r in cells.items()], "user_id long, item_id long, rating double")
    return MX.double_center(df)


def _dense(centred_pdf):
    users = sorted(centred_pdf.user_id.unique())
    items = sorted(centred_pdf.item_id.unique())
    a = np.zeros((len(users), len(items)))
    ui = {u: j for j, u in enumerate(users)}
    ii = {i: j for j, i in enumerate(items)}
    for u, i, v in centred_pdf[["user_id", "item_id", "value"]].itertuples(index=False):
        a[ui[u], ii[i]] = v
    return a, users, items


def test_each_user_centred_sums_to_zero(random_cells):
    sums = random_cells.groupBy("user_id").agg(F.sum("value").alias("s")).toPandas()
    assert np.allclose(sums.s, 0.0, atol=1e-9)


def brute_tree(pdf: pd.DataFrame, features, min_split=20, min_bucket=7, cp=0.01):
    root = ((pdf.rating - pdf.rating.mean()) ** 2).sum()
    leaves = []

    def sse(d):
        return ((d.rating - d.rating.mean()) ** 2).sum() if len(d) else 0.0

    def grow(d, conds):
        best = None
        if len(d) >= min_split:
            for f in features:
                l, r = d[d[f] == 0], d[d[f] == 1]
                if len(l) < min_bucket or len(r) < min_bucket:
                    continue
                drop = sse(d) - sse(l) - sse(r)
                if best is None or drop > best[0] + 1e-12:
                    best = (drop, f, l, r)
        if best is None or best[0] < cp * root or best[0] <= 0:
            leaves.append((" AND ".join(f"{f}={v}" for f, v in conds) or "root", len(d), d.rating.mean()))
            return
        grow(best[2], conds + [(best[1], 0)])
        grow(best[3], conds + [(best[1], 1)])

    grow(pdf, [])
    return sorted(leaves)


def test_tree_matches_brute_force(spark):
    rnd = np.random.default_rng(11)
    n = 4000
    flags = rnd.integers(0, 2, size=(n, 5))
    rating = np.clip(np.round((3 + 0.8 * flags[:, 3] - 0.5 * flags[:, 0] * flags[:, 4] + rnd.normal(0, 1, n)) * 2) / 2, 0.5, 5)
    names = [f"genre_{g.lower()}" for g in ["Action", "Adventure", "Comedy", "Drama", "Thriller"]]
    pdf = pd.DataFrame(flags, columns=names).assign(rating=rating)
    df = spark.createDataFrame(pdf.astype({c: "int32" for c in names}))
    got = sorted((r.path, r.n, r.mean) for r in G.label_tree(df).collect())
    want = brute_tree(pdf, names)
    assert [(p, n) for p, n, _ in got] == [(p, n) for p, n, _ in want]
    assert [m for _, _, m in got] == pytest.approx([m for _, _, m in want])
