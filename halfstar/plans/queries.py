"""One function per job: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the ``ratings``, ``movie_lines`` and
``rating_lines`` tables as Parquet. Parameters default to the analysis's
settings and can be overridden by keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import MAIN_GENRES, on_half_star_grid
from halfstar.operators import backtests as BT
from halfstar.operators import biases as B
from halfstar.operators import genres as G
from halfstar.operators import matrix as MX
from halfstar.operators import profiling as P
from halfstar.operators.cleaning import anti_join_rows as anti_join_op
from halfstar.operators.cleaning import enrich_ratings as enrich_op
from halfstar.operators.cleaning import quarantine_ratings as quarantine_op
from halfstar.operators.cleaning import validate_unique_pairs as validate_pairs_op
from halfstar.operators.splitting import hash_sample
from halfstar.operators.splitting import holdout_drop_cold as drop_cold_op
from halfstar.operators.splitting import holdout_return_cold as return_cold_op
from halfstar.operators.splitting import stratified_split as split_op
from halfstar.plans import datasets as D
from halfstar.plans import preparation as PR
from halfstar.session import cut_lineage, fingerprint, state_path
from halfstar.sources import snapshots
from halfstar.sources.lines import parse_catalog_lines, parse_rating_lines
from halfstar.sources.tables import load_movie_lines, load_rating_lines, load_ratings, table_path

RATING_COLS = ["user_id", "item_id", "rating"]
DEFAULT_SUPPORT = 15


# ---------------------------------------------------------------- reading


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the raw ratings export; rejected lines go to quarantine."""
    return PR.read_rating_lines_job(spark, data_dir)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item catalog parsed from the raw catalog lines; dropped lines go to quarantine."""
    parsed = parse_catalog_lines(load_movie_lines(spark, data_dir))
    snapshots.write_version(parsed.rejected, PR.quarantine_root(spark, table_path(data_dir, "movie_lines"), "movie_lines"))
    return parsed.rows


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed rating marked accepted or rejected with a reason.

    Accepted rows and rejected rows are written as two tables under the shared
    state folder; the returned rows are read back from them.
    """
    marked = quarantine_op(load_ratings(spark, data_dir), D.catalog(spark, data_dir))
    root = state_path(spark, "quarantine", "ratings", fingerprint(table_path(data_dir, "ratings")))
    return snapshots.write_partitioned_snapshot(marked, root, split_col="status")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with each movie's title and genres; ratings of unknown movies keep null text."""
    return D.enriched(spark, data_dir)


def validate_unique_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once (all rows counted, null ratings included), which must be merged before a matrix is built."""
    return validate_pairs_op(load_ratings(spark, data_dir))


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw exports, keep one rating per pair, enrich, mark the outer split and save it partitioned by split; returns the saved rows."""
    return PR.prepare_dataset(spark, data_dir)


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched valid ratings with the outer split, saved partitioned by split and read back."""
    marked = D.outer_split(spark, data_dir).join(D.catalog(spark, data_dir), "item_id", "left")
    root = state_path(spark, "snapshots", fingerprint(data_dir.rstrip("/")))
    return PR.write_snapshot(spark, marked, root)


def load_or_prepare(spark: SparkSession, data_dir: str, split: str = "development",
                    refresh: bool = False) -> DataFrame:
    """One split of the saved prepared table, rebuilt first only when it is missing, incomplete or a refresh is asked."""
    return PR.load_or_prepare(spark, data_dir, split, refresh)


# ---------------------------------------------------------------- splits and samples


def stratified_split(spark: SparkSession, data_dir: str, p: str = D.INNER_P, seed: int = D.INNER_SEED) -> DataFrame:
    """Valid ratings with ``held_out``: a rating-stratified 35% share chosen by seeded hash."""
    return split_op(D.valid(spark, data_dir), p, seed).select(*RATING_COLS, "held_out")


def holdout_drop_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner train/test sets; held-out rows whose user or movie never occurs in training are dropped."""
    return D.inner_split(spark, data_dir).select(*RATING_COLS, "split")


def holdout_return_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outer development/holdout sets; held-out rows with an unseen user or movie go back to development."""
    return D.outer_split(spark, data_dir).select(*RATING_COLS, "split")


def anti_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings that the outer split returns to development: those with no equal row in the holdout."""
    marked = split_op(D.valid(spark, data_dir), D.OUTER_P, D.OUTER_SEED)
    catalog = D.catalog(spark, data_dir)
    held_out = enrich_op(marked.filter("held_out"), catalog)
    return anti_join_op(held_out, enrich_op(return_cold_op(marked).filter("split = 'holdout'"), catalog))


def preview_sample(spark: SparkSession, data_dir: str, n: int = 7, seed: int = 1) -> DataFrame:
    """Exactly seven enriched ratings chosen by seeded hash, for a repeatable preview."""
    return enrich_op(hash_sample(D.valid(spark, data_dir), n, seed), D.catalog(spark, data_dir))


def genre_sample(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 1) -> DataFrame:
    """An exact, repeatable sample of 50,000 enriched ratings with the five genre flags."""
    sample = preview_sample(spark, data_dir, n, seed)
    return G.label_flags(sample).select(*RATING_COLS, "genres", *[f"genre_{g.lower()}" for g in MAIN_GENRES])


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (movie, title) pairs among the ratings; an unknown movie pairs with a null title."""
    rated = load_ratings(spark, data_dir).filter(on_half_star_grid("rating")).select("item_id").distinct()
    return rated.join(D.catalog(spark, data_dir).select("item_id", "title"), "item_id", "left")


# ---------------------------------------------------------------- profiles of the development set


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the enriched development set."""
    return P.table_shape(D.enriched_development(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies of the development set: the rating matrix dimensions."""
    return P.distinct_counts(D.development(spark, data_dir))


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie in the development set."""
    return P.activity(D.development(spark, data_dir), "item_id")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user in the development set."""
    return P.activity(D.development(spark, data_dir), "user_id")


def peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most ratings held by one movie and by one user in the development set."""
    return P.peak_activity(D.development(spark, data_dir))


def top_rated_items(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """The most rated movies of the development set, ranked (ties by id)."""
    return P.top_active(D.development(spark, data_dir), "item_id", n)


def top_active_users(spark: SparkSession, data_dir: str, n: int = 800) -> DataFrame:
    """The most active users of the development set, ranked (ties by id)."""
    return P.top_active(D.development(spark, data_dir), "user_id", n)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per star value; values that never occur are absent."""
    return P.rating_histogram(D.development(spark, data_dir))


def title_histograms(spark: SparkSession, data_dir: str,
                     patterns: Sequence[str] = P.DEFAULT_TITLE_PATTERNS) -> DataFrame:
    """Rating histograms pooled over all titles matching each pattern."""
    return P.title_histograms(D.development(spark, data_dir), D.catalog(spark, data_dir), patterns)


# ---------------------------------------------------------------- genres


def label_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched rating with a 0/1 flag for each of the five main genres."""
    return G.label_flags(D.enriched(spark, data_dir)).select(
        "user_id", "item_id", "genres", *[f"genre_{g.lower()}" for g in MAIN_GENRES])


def label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per main genre and overall, over the genre sample."""
    return G.label_means(genre_sample(spark, data_dir))


def label_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ratings with and without four main genres, over the genre sample."""
    return G.label_box_stats(genre_sample(spark, data_dir))


def label_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of a least-squares regression tree of rating on the genre flags of the genre sample."""
    return G.label_tree(genre_sample(spark, data_dir))


# ---------------------------------------------------------------- bias models on the inner split


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean training rating every model starts from, with the training row count."""
    train, _ = D.train_test(spark, data_dir)
    return B.global_mean(train)


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting the training mean for every test row."""
    train, test = D.train_test(spark, data_dir)
    mu = B.mean_value(train)
    return B.score(test.withColumn("prediction", F.lit(mu).cast("double")))


def item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk item effects with titles."""
    train, _ = D.train_test(spark, data_dir)
    mu = B.mean_value(train)
    return (B.item_bias(train, mu, 0.0).join(D.catalog(spark, data_dir).select("item_id", "title"), "item_id", "left")
            .select("item_id", "title", "item_bias"))


def item_bias_shrunk(spark: SparkSession, data_dir: str, lam: float = 2.0) -> DataFrame:
    """Movie effects shrunk toward zero by the count penalty lambda."""
    train, _ = D.train_test(spark, data_dir)
    return B.item_bias(train, B.mean_value(train), lam)


def user_bias(spark: SparkSession, data_dir: str, item_lambda: float = 2.0) -> DataFrame:
    """Unshrunk user effects on top of the shrunk item effects."""
    train, _ = D.train_test(spark, data_dir)
    mu = B.mean_value(train)
    return B.user_bias(train, mu, B.item_bias(train, mu, item_lambda), 0.0)


def item_user_bias_shrunk(spark: SparkSession, data_dir: str, lam: float = 2.0) -> DataFrame:
    """Shrunk movie effects, then shrunk user effects on their residuals, with one lambda."""
    train, _ = D.train_test(spark, data_dir)
    return B.item_user_bias_table(B.fit_item_user_bias(train, lam))


def predict_biases(spark: SparkSession, data_dir: str, lam: float = 2.0) -> DataFrame:
    """Test predictions of the mean plus shrunk movie and user effects, with their errors."""
    train, test = D.train_test(spark, data_dir)
    model = B.fit_item_user_bias(train, lam)
    return (B.predict_biases(test.select(*RATING_COLS), model)
            .select(*RATING_COLS, "prediction", (F.col("prediction") - F.col("rating")).alias("error")))


def bias_leaderboard(spark: SparkSession, data_dir: str, lam: float = 2.0) -> DataFrame:
    """Three-row leaderboard: how much movie and user effects cut the test error."""
    train, test = D.train_test(spark, data_dir)
    return B.bias_leaderboard(train, test, lam, lam)


def refit_biases_in_sample(spark: SparkSession, data_dir: str, item_lambda: float = 2.0,
                           shared_lambda: float = 2.0) -> DataFrame:
    """The three effect models refitted on the development set and scored on it."""
    dev, _ = D.development_holdout(spark, data_dir)
    return B.bias_leaderboard(dev, dev, item_lambda, shared_lambda, methods=(
        "Baseline model (in sample)", "Movie effect, regularized", "Movie and user effect (regul., in sample)"))


def evaluate_holdout_biases(spark: SparkSession, data_dir: str, item_lambda: float = 2.0,
                            shared_lambda: float = 2.0) -> DataFrame:
    """The three effect models fitted on the development set and scored on the holdout."""
    dev, hold = D.development_holdout(spark, data_dir)
    return B.bias_leaderboard(dev, hold, item_lambda, shared_lambda, methods=(
        "Baseline model (out of sample)", "Movie effect, regularized (out of sample)",
        "Movie and user effect (regul., out of sample)"))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well movie and user effects would have predicted each year's ratings from earlier years alone."""
    return BT.backtest_by_year(load_ratings(spark, data_dir))


def evaluate_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well genres stand in for the movie effect on movies that nobody has rated yet."""
    return BT.evaluate_new_movies(D.development(spark, data_dir), D.catalog(spark, data_dir))


def evaluate_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast predictions improve for members the model has never seen, as they rate more movies."""
    return BT.evaluate_new_users(D.valid(spark, data_dir), parse_rating_lines(load_rating_lines(spark, data_dir)).rows)


def evaluate_genre_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model fitted on one genre's ratings predicts them better than the overall model."""
    return BT.evaluate_genre_models(*D.train_test(spark, data_dir), D.catalog(spark, data_dir))


# ---------------------------------------------------------------- the centred matrix and its factors


def _centred(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT) -> DataFrame:
    """The double-centred cells of the support-filtered training rows."""
    train, _ = D.train_test(spark, data_dir)
    return MX.double_center(MX.min_support_filter(train.select(*RATING_COLS), m))


def min_support_filter(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT) -> DataFrame:
    """Training rows of movies with at least m ratings, then of users with at least m of those."""
    train, _ = D.train_test(spark, data_dir)
    return MX.min_support_filter(train.select(*RATING_COLS), m)


def double_center(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT) -> DataFrame:
    """Support-filtered ratings centred on movie means, then on user means of the result."""
    return _centred(spark, data_dir, m)


def sparse_rows(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT) -> DataFrame:
    """Sparse user rows of the centred matrix."""
    return MX.sparse_rows(_centred(spark, data_dir, m))


def pivot_ratings(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT) -> DataFrame:
    """Wide users-by-items ratings of the support-filtered training rows.

    The columns are the filtered matrix's items, a set bounded by the support
    threshold.
    """
    cells = cut_lineage(min_support_filter(spark, data_dir, m), "supported")
    ids = [r["item_id"] for r in cells.select("item_id").distinct().orderBy("item_id").collect()]
    return MX.pivot_ratings(cells, ids)


def unpivot_ratings(spark: SparkSession, data_dir: str, m: int = DEFAULT_SUPPORT) -> DataFrame:
    """Long rows recovered from the wide table of ``pivot_ratings``: a round trip."""
    return MX.unpivot_ratings(pivot_ratings(spark, data_dir, m), value="rating")
