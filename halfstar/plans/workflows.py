"""End-to-end analyses built from the operators.

* ``select_model`` tunes on an inner split of the development set: the item
  and shared shrinkage weights over their grids, then the SVD rank, giving a
  fifteen-row leaderboard (five effect models, ten ranks).
* ``refit_in_sample`` refits the chosen models on the whole development set and
  scores that same set (six rows); ``evaluate_holdout`` scores the holdout with
  the refitted model (six rows, the SVD rows clamped to the rating scale; the
  rank-25 row is the headline).
* ``profile_report`` profiles the development set in one job.

The inner split is taken from the development set, so the holdout never
influences tuning. Every leaderboard is assembled from single-pass aggregates:
one join of the scored rows to the effect and factor tables, one aggregate with
a sum per model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions.columns import MAIN_GENRES, clamp
from halfstar.operators import biases as B
from halfstar.operators import factors as FA
from halfstar.operators import genres as G
from halfstar.operators import matrix as MX
from halfstar.operators import profiling as P
from halfstar.operators import tuning as TU
from halfstar.operators.cleaning import enrich_ratings
from halfstar.operators.recommending import recommend
from halfstar.operators.splitting import hash_sample
from halfstar.plans import datasets as D

RATING_COLS = ["user_id", "item_id", "rating"]
DEFAULT_SUPPORT = 15

LEADERBOARD_SCHEMA = "step int, method string, rmse double, parameter double"


def leaderboard(rows: DataFrame, models: Sequence[tuple[str, Column, float | None]], first_step: int = 1) -> DataFrame:
    """Score several predictions of the same rows in one aggregate.

    ``models`` are ``(method, prediction, parameter)``; the result has one row
    per model, ``step`` numbering them in order. An RMSE is null unless every
    row has a prediction.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, (_, pred, _) in enumerate(models):
        aggs += [F.count(pred).alias(f"c{j}"), F.avg(F.pow(pred - F.col("rating"), F.lit(2.0))).alias(f"m{j}")]
    totals = rows.agg(*aggs)
    structs = [F.struct(F.lit(first_step + j).cast("int").alias("step"), F.lit(method).alias("method"),
                        F.when((F.col(f"c{j}") == F.col("n")) & (F.col("n") > 0), F.sqrt(F.col(f"m{j}"))).alias("rmse"),
                        F.lit(param).cast("double").alias("parameter"))
               for j, (method, _, param) in enumerate(models)]
    return totals.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


@dataclass(frozen=True)
class Tuned:
    item_lambda: float
    item_rmse: float
    shared_lambda: float
    shared_rmse: float


def tune_lambdas(train: DataFrame, test: DataFrame, mu: float) -> Tuned:
    li, ri = TU.best_value(TU.tune_item_lambda(train, test, mu=mu))
    ls, rs = TU.best_value(TU.tune_shared_lambda(train, test, mu=mu))
    return Tuned(li, ri, ls, rs)


def select_model(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT,
                 ranks: Sequence[int] = FA.TUNING_RANKS) -> DataFrame:
    """Fifteen-row leaderboard on the inner split of the development set."""
    train, test = D.train_test(spark, data_dir)
    mu = B.mean_value(train)
    tuned = tune_lambdas(train, test, mu)

    stats = B.item_stats(train)
    items = stats.select("item_id",
                         B.shrunk("s_i", "n_i", mu, 0.0).alias("bi_plain"),
                         B.shrunk("s_i", "n_i", mu, tuned.item_lambda).alias("bi_item"))
    users_plain = B.user_bias(train, mu, items.select("item_id", F.col("bi_item").alias("item_bias")), 0.0) \
        .withColumnRenamed("user_bias", "bu_plain")
    scored = test.select(*RATING_COLS).join(items, "item_id", "left").join(users_plain, "user_id", "left")
    effects = leaderboard(scored, [
        ("Baseline model", F.lit(mu).cast("double"), None),
        ("Movie effect", F.lit(mu).cast("double") + F.col("bi_plain"), 0.0),
        ("Movie effect, regularized", F.lit(mu).cast("double") + F.col("bi_item"), tuned.item_lambda),
        ("Movie and user effect", F.lit(mu).cast("double") + F.col("bi_item") + F.col("bu_plain"), tuned.item_lambda),
    ])
    shared = spark.createDataFrame(
        [(5, "Movie + user, regularized", tuned.shared_rmse, tuned.shared_lambda)], LEADERBOARD_SCHEMA)

    model = B.fit_item_user_bias(train, tuned.shared_lambda, mu=mu)
    centred = MX.double_center(MX.min_support_filter(train.select(*RATING_COLS), m))
    factors = FA.truncated_svd(centred, max(ranks))
    sweep = FA.rank_sweep(test, mu, model.items, model.users, factors, ranks)
    svd_rows = sweep.select((F.row_number().over(_by_k()) + F.lit(5)).cast("int").alias("step"), "method", "rmse",
                            F.col("k").cast("double").alias("parameter"))
    return effects.unionByName(shared).unionByName(svd_rows)


def _by_k():
    from pyspark.sql import Window
    return Window.orderBy("k")


@dataclass(frozen=True)
class RefitModel:
    mu: float
    item_only: DataFrame
    model: B.BiasModel
    factors: FA.Factors
    tuned: Tuned


def refit(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT, k_max: int = max(FA.FINAL_RANKS)) -> tuple[DataFrame, DataFrame, RefitModel]:
    """Tune the weights on the inner split, then refit everything on development."""
    dev, hold = D.development_holdout(spark, data_dir)
    train, test = D.train_test(spark, data_dir)
    tuned = tune_lambdas(train, test, B.mean_value(train))
    mu = B.mean_value(dev)
    item_only = B.item_bias(dev, mu, tuned.item_lambda)
    model = B.fit_item_user_bias(dev, tuned.shared_lambda, mu=mu)
    centred = MX.double_center(MX.min_support_filter(dev.select(*RATING_COLS), m))
    factors = FA.truncated_svd(centred, k_max)
    return dev, hold, RefitModel(mu, item_only, model, factors, tuned)


def _score_refit(rows: DataFrame, fit: RefitModel, ranks: Sequence[int], clamped: bool, suffixes: tuple[str, str, str, str]) -> DataFrame:
    with_d = FA.attach_deltas(rows.select(*RATING_COLS), fit.factors, ranks)
    scored = (with_d.join(fit.item_only.withColumnRenamed("item_bias", "bi_item"), "item_id", "left")
              .join(fit.model.items, "item_id", "left").join(fit.model.users, "user_id", "left"))
    base = F.lit(fit.mu) + F.col("item_bias") + F.col("user_bias")
    models = [
        ("Baseline model " + suffixes[0], F.lit(fit.mu), None),
        ("Movie effect, regularized" + suffixes[1], F.lit(fit.mu) + F.col("bi_item"), fit.tuned.item_lambda),
        ("Movie and user effect (regul., " + suffixes[2] + ")", base, fit.tuned.shared_lambda),
    ]
    for k in ranks:
        p = base + F.col(f"delta_{k}")
        models.append((f"SVD with {k} factor(s){suffixes[3]}", clamp(p) if clamped else p, float(k)))
    return leaderboard(scored, models)


def refit_in_sample(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT,
                    ranks: Sequence[int] = FA.FINAL_RANKS) -> DataFrame:
    """Six rows: the refitted models scored on the development set itself, unclamped."""
    dev, _, fit = refit(spark, data_dir, m, max(ranks))
    return _score_refit(dev, fit, ranks, False, ("(in sample)", "", "in sample", ""))


def evaluate_holdout(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT,
                     ranks: Sequence[int] = FA.FINAL_RANKS) -> DataFrame:
    """Six rows: the refitted models scored on the holdout; SVD rows clamped."""
    _, hold, fit = refit(spark, data_dir, m, max(ranks))
    return _score_refit(hold, fit, ranks, True, ("(out of sample)", " (out of sample)", "out of sample", ", out of sample"))


def recommend_movies(spark: SparkSession, data_dir: str, n: int = 10, m: int = DEFAULT_SUPPORT, k: int = 25) -> DataFrame:
    """The ``n`` movies that each user hasn't rated and is predicted to rate highest by the refitted model."""
    dev, hold, fit = refit(spark, data_dir, m, k)
    catalog = D.catalog(spark, data_dir).select("item_id", "title")
    nothing = F.array(*[F.lit(0.0)] * fit.factors.k).cast("array<double>")
    users = fit.model.users.join(fit.factors.users, "user_id", "left").select(
        "user_id", (F.lit(fit.mu) + F.col("user_bias")).alias("base"), F.coalesce("factors", nothing).alias("factors"))
    items = fit.model.items.join(catalog, "item_id", "left_semi").join(FA.scaled_items(fit.factors), "item_id", "left").select(
        "item_id", "item_bias", F.coalesce("vs", nothing).alias("factors"))
    best = recommend(users, items, dev.select("user_id", "item_id").union(hold.select("user_id", "item_id")), n)
    return best.join(catalog, "item_id").select("user_id", "rank", "item_id", "title", "prediction")


def _section(df: DataFrame, section: str, label: Column, value: Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), label.cast("string").alias("label"),
                     value.cast("double").alias("value"))


def profile_report(spark: SparkSession, data_dir: str, sample_n: int = 50_000, top_items: int = 2000,
                   top_users: int = 800) -> DataFrame:
    """The development profile as one long table: ``section, label, value``.

    Sections: shape, distinct counts, peak activity, top items and users (label
    ``rank:id``), rating histogram, title-pattern histograms (``pattern|rating``),
    genre means, box statistics (``genre|flag|stat``) and tree leaves
    (``path|n`` and ``path|mean``) over the genre sample.
    """
    dev = D.development(spark, data_dir)
    catalog = D.catalog(spark, data_dir)
    enriched = enrich_ratings(dev, catalog)
    sample = G.label_flags(enrich_ratings(hash_sample(dev, sample_n, 1), catalog))
    parts = []
    shape = P.table_shape(enriched)
    parts += [_section(shape, "shape", F.lit(c), F.col(c)) for c in ("n_rows", "n_columns")]
    counts = P.distinct_counts(dev)
    parts += [_section(counts, "distinct", F.lit(c), F.col(c)) for c in ("n_users", "n_items")]
    peak = P.peak_activity(dev)
    parts += [_section(peak, "peak", F.lit(c), F.col(c)) for c in ("max_item_n", "max_user_n")]
    top_i = P.top_active(dev, "item_id", top_items)
    parts.append(_section(top_i, "top_items", F.concat_ws(":", "rank", "item_id"), F.col("n")))
    top_u = P.top_active(dev, "user_id", top_users)
    parts.append(_section(top_u, "top_users", F.concat_ws(":", "rank", "user_id"), F.col("n")))
    parts.append(_section(P.rating_histogram(dev), "rating_histogram", F.col("rating"), F.col("n")))
    th = P.title_histograms(dev, catalog)
    parts.append(_section(th, "title_histograms", F.concat_ws("|", "pattern", "rating"), F.col("n")))
    means = G.label_means(sample)
    parts += [_section(means, "label_means", F.lit(c), F.col(c)) for c in
              [f"avg_{g.lower()}" for g in MAIN_GENRES] + ["avg_all"]]
    box = G.label_box_stats(sample)
    for stat in ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"):
        parts.append(_section(box, "label_box_stats", F.concat_ws("|", "genre", "flag", F.lit(stat)), F.col(stat)))
    tree = G.label_tree(sample)
    parts.append(_section(tree, "label_tree", F.concat_ws("|", "path", F.lit("n")), F.col("n")))
    parts.append(_section(tree, "label_tree", F.concat_ws("|", "path", F.lit("mean")), F.col("mean")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
