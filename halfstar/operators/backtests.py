"""How well the effect models predict what they have not seen: later years, new movies, new members.

Each evaluation fits ``mu + b_item + b_user`` (see ``operators.biases``) on one
part of the ratings and scores another. All are grouped sums and joins; no
model is fitted in a loop.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import MAIN_GENRES, exact_ceil, genre_flag_name, genre_flags, latest_rating_winner, on_half_star_grid
from halfstar.operators import biases as B
from halfstar.operators.splitting import mark_first_by_hash
from halfstar.session import cut_lineage

NO_TIME = "1970-01-01 00:00:00"
LAMBDA = 2.0


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(prediction - F.col("rating"), F.lit(2.0))))


def _effect(total: str, n: str, mean: Column, lam: float) -> Column:
    return (F.col(total) - F.col(n) * mean) / (F.col(n) + F.lit(lam))


def backtest_by_year(ratings: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Errors in each year of a model that knows earlier years only: ``year, n_train, n_test, rmse_mean, rmse``.

    A pair rated again counts with its latest rating so far. So a rating is
    valid from the year after it was given to the year in which the next one of
    its pair came. Items' sums change only where such a span begins or ends;
    running sums over those changes give every year's item effects at once.
    Users' sums are taken for the years in which they have ratings to predict.
    Ratings without a time take no part.
    """
    timed = ratings.filter(on_half_star_grid("rating") & (F.col("rated_at") != F.lit(NO_TIME).cast("timestamp_ntz")))
    pair = Window.partitionBy("user_id", "item_id").orderBy("year")
    given = (timed.groupBy("user_id", "item_id", F.year("rated_at").alias("year")).agg(latest_rating_winner()["rating"].alias("rating"))
             .withColumn("until", F.lead("year").over(pair)))
    given = cut_lineage(given, "yearly-ratings")
    last = given.agg(F.max("year")).first()[0]

    changes = given.select("item_id", F.explode(F.array(
        F.struct((F.col("year") + 1).alias("year"), F.lit(1).alias("n"), F.col("rating").alias("s")),
        F.struct((F.col("until") + 1).alias("year"), F.lit(-1).alias("n"), (-F.col("rating")).alias("s")))).alias("c"))
    changes = changes.select("item_id", "c.*").filter("year is not null").groupBy("item_id", "year").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    years = given.groupBy("year").agg(F.count("*").alias("n_test"))
    item = Window.partitionBy("item_id").orderBy("year")
    known = changes.select(
        "item_id", F.sum("n").over(item).alias("n"), F.sum("s").over(item).alias("s"),
        F.col("year").alias("first"), F.coalesce(F.lead("year").over(item) - 1, F.lit(last)).alias("last"))
    known = known.filter(F.col("first") <= F.col("last")).select("item_id", F.explode(F.sequence("first", "last")).alias("year"), "n", "s")
    # One row for each year.
    means = years.join(known.groupBy("year").agg(F.sum("n").alias("n_train"), (F.sum("s") / F.sum("n")).alias("mu")), "year", "left")
    items = known.join(F.broadcast(means.select("year", "mu")), "year").select(
        "item_id", "year", _effect("s", "n", F.col("mu"), lam).alias("b_i"))

    asked = given.select("user_id", F.col("year").alias("asked")).distinct()
    history = (given.join(asked, "user_id").filter("year < asked and (until is null or until >= asked)")
               .select("user_id", "item_id", "rating", F.col("asked").alias("year")))
    users = (history.join(items, ["item_id", "year"]).groupBy("user_id", "year")
             .agg(F.count("*").alias("n"), F.sum(F.col("rating") - F.col("b_i")).alias("s"))
             .join(F.broadcast(means.select("year", "mu")), "year")
             .select("user_id", "year", _effect("s", "n", F.col("mu"), lam).alias("b_u")))
    scored = (given.join(items, ["item_id", "year"], "left").join(users, ["user_id", "year"], "left")
              .join(F.broadcast(means), "year"))
    effects = F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
    return scored.groupBy("year").agg(
        F.coalesce(F.first("n_train"), F.lit(0)).alias("n_train"), F.first("n_test").alias("n_test"),
        _rmse(F.col("mu")).alias("rmse_mean"), _rmse(F.col("mu") + effects).alias("rmse"))


def evaluate_new_movies(ratings: DataFrame, catalog: DataFrame, share: int = 10, seed: int = 1, lam: float = LAMBDA) -> DataFrame:
    """Errors on movies held out as a whole: ``step, method, rmse``.

    One in ``share`` of the rated catalog movies is new: none of its ratings is
    trained on. The mean effect of the trained movies with the same genre flags
    stands in for its own.
    """
    flags = [genre_flag_name(g) for g in MAIN_GENRES]
    known = ratings.select("item_id").distinct().join(catalog.select("item_id", *[c.alias(n) for n, c in genre_flags().items()]), "item_id")
    movies = mark_first_by_hash(known, seed, lambda n: exact_ceil(Fraction(1, share), n), keys=["item_id"], flag="is_new")
    marked = ratings.join(movies.select("item_id", "is_new"), "item_id", "left")
    train = marked.filter(~F.coalesce("is_new", F.lit(False)))
    model = B.fit_item_user_bias(train, lam)
    genre = movies.join(model.items, "item_id").groupBy(*flags).agg(F.avg("item_bias").alias("g"))
    test = (marked.filter("is_new").join(movies.filter("is_new").select("item_id", *flags), "item_id")
            .join(genre, flags, "left").join(model.users, "user_id", "left"))
    mu, user = F.lit(model.mu).cast("double"), F.coalesce("user_bias", F.lit(0.0))
    steps = [("Baseline model", mu), ("User effect", mu + user),
             ("Genre and user effect", mu + F.coalesce("g", F.lit(0.0)) + user)]
    errors = test.agg(*[_rmse(p).alias(f"e{i}") for i, (_, p) in enumerate(steps)])
    return errors.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("method"), F.col(f"e{i}").alias("rmse"))
        for i, (name, _) in enumerate(steps)])).alias("r")).select("r.*")


def evaluate_new_users(valid: DataFrame, arriving: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Errors on members the model never saw, by how many of their ratings came before: ``n_known, n, rmse_movie, rmse``.

    Movie effects come from ``valid``. A member's own effect is fitted on the
    ratings before the predicted one, by time, then movie.
    """
    mu = B.mean_value(valid)
    new = (arriving.join(valid.select("user_id").distinct(), "user_id", "left_anti").groupBy("user_id", "item_id")
           .agg(latest_rating_winner().alias("w")).select("user_id", "item_id", "w.rated_at", "w.rating"))
    before = Window.partitionBy("user_id").orderBy("rated_at", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    movie = F.lit(mu).cast("double") + F.coalesce("item_bias", F.lit(0.0))
    known = (new.join(B.item_bias(valid, mu, lam), "item_id", "left").withColumn("movie", movie)
             .withColumn("n_known", F.count("*").over(before))
             .withColumn("own", F.coalesce(F.sum(F.col("rating") - F.col("movie")).over(before), F.lit(0.0))))
    return known.groupBy("n_known").agg(
        F.count("*").alias("n"), _rmse(F.col("movie")).alias("rmse_movie"),
        _rmse(F.col("movie") + F.col("own") / (F.col("n_known") + F.lit(lam))).alias("rmse"))


def genre_labels(genres: Column) -> Column:
    """The distinct labels of a genre text, in lower case, without empty ones."""
    labels = F.transform(F.split(F.lower(genres), "\\|"), lambda g: F.regexp_replace(g, r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(F.filter(labels, lambda g: g != ""))


def evaluate_genre_models(train: DataFrame, test: DataFrame, catalog: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Errors by genre of the overall model and of one fitted on the genre alone: ``genre, n_train, n_test, rmse_all, rmse_genre``."""
    labels = catalog.select("item_id", F.explode(genre_labels(F.col("genres"))).alias("genre"))
    overall = B.predict_biases(test.select("user_id", "item_id", "rating"), B.fit_item_user_bias(train, lam))
    tested = overall.select("user_id", "item_id", "rating", F.col("prediction").alias("p_all")).join(labels, "item_id")
    trained = train.select("user_id", "item_id", "rating").join(labels, "item_id")
    items = trained.groupBy("genre", "item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    # One row for each genre.
    means = items.groupBy("genre").agg(F.sum("n").alias("n_train"), (F.sum("s") / F.sum("n")).alias("mu"))
    items = items.join(means, "genre").select("genre", "item_id", _effect("s", "n", F.col("mu"), lam).alias("b_i"))
    # One task seldom reads two ratings of a user and genre, so they meet before they are summed.
    users = (trained.join(items, ["genre", "item_id"]).repartition("genre", "user_id").groupBy("genre", "user_id")
             .agg(F.count("*").alias("n"), F.sum(F.col("rating") - F.col("b_i")).alias("s")).join(means, "genre")
             .select("genre", "user_id", _effect("s", "n", F.col("mu"), lam).alias("b_u")))
    scored = (tested.join(items, ["genre", "item_id"], "left").join(users, ["genre", "user_id"], "left").join(means, "genre", "left"))
    own = F.col("mu") + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
    return scored.groupBy("genre").agg(
        F.coalesce(F.first("n_train"), F.lit(0)).alias("n_train"), F.count("*").alias("n_test"),
        _rmse(F.col("p_all")).alias("rmse_all"), _rmse(own).alias("rmse_genre"))
