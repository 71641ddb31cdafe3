"""Global mean, item and user effects, and their scoring.

The predictor is ``mu + b_item + b_user``. Item effects come from one grouped
aggregate over the training rows (``count`` and ``sum`` combine map-side, so a
movie holding a third of all ratings is no slower than any other); user
effects need each training row's item effect, a join against the per-item
table, then one aggregate per user. Residual sums are computed as
``sum(rating) - n * mu``: half-star ratings sum exactly in a double, which
keeps the result independent of summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import rmse_columns


def global_mean(train: DataFrame) -> DataFrame:
    """One row: ``mu``, the mean training rating, and ``n_train``."""
    return train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n_train"))


def mean_value(train: DataFrame) -> float | None:
    """The global mean as a number (one aggregate, one scalar to the driver).

    An empty training set has none; predictions made from it are null.
    """
    return train.agg(F.avg("rating").cast("double")).collect()[0][0]


def item_stats(train: DataFrame) -> DataFrame:
    """Per item: ``n_i`` training rows and ``s_i`` their rating sum."""
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_i"), F.sum("rating").alias("s_i"))


def shrunk(sum_col: str, n_col: str, mu: float, lam: float):
    """``(sum - n * mu) / (n + lambda)``: a mean residual shrunk toward zero."""
    return (F.col(sum_col) - F.col(n_col) * F.lit(mu).cast("double")) / (F.col(n_col) + F.lit(float(lam)))


def item_bias(train: DataFrame, mu: float, lam: float = 0.0) -> DataFrame:
    """``item_id, item_bias``: the item's residual sum over ``n_i + lambda``.

    ``lambda = 0`` is the plain mean residual; a larger lambda never increases
    the absolute effect.
    """
    return item_stats(train).select("item_id", shrunk("s_i", "n_i", mu, lam).alias("item_bias"))


def user_bias(train: DataFrame, mu: float, items: DataFrame, lam: float = 0.0) -> DataFrame:
    """``user_id, user_bias``: residuals after ``mu`` and the given item effect.

    ``items`` holds ``item_id, item_bias``; the user effect is the residual sum
    over ``n_u + lambda``. With ``lambda = 0`` it is the plain mean.
    """
    resid = train.join(items, "item_id", "left").select(
        "user_id", (F.col("rating") - F.col("item_bias")).alias("_r"))
    return resid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_u"), F.sum("_r").alias("s_u")
    ).select("user_id", shrunk("s_u", "n_u", mu, lam).alias("user_bias"))


@dataclass(frozen=True)
class BiasModel:
    """A fitted ``mu + b_item + b_user`` model.

    ``items`` has ``item_id, item_bias`` (shrunk with ``item_lambda``);
    ``users`` has ``user_id, user_bias`` fitted on top of ``items`` with
    ``user_lambda``.
    """
    mu: float
    items: DataFrame
    users: DataFrame
    item_lambda: float
    user_lambda: float


def fit_item_user_bias(train: DataFrame, lam: float = 2.0, user_lam: float | None = None,
                       mu: float | None = None) -> BiasModel:
    """Shrunk item effects, then shrunk user effects on their residuals.

    One pass, no alternation. ``user_lam`` defaults to the shared ``lam``.
    """
    mu = mean_value(train) if mu is None else mu
    user_lam = lam if user_lam is None else user_lam
    items = item_bias(train, mu, lam)
    users = user_bias(train, mu, items, user_lam)
    return BiasModel(mu, items, users, lam, user_lam)


def item_user_bias_table(model: BiasModel) -> DataFrame:
    """Both effect tables as ``kind, id, bias`` rows."""
    return (model.items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), F.col("item_bias").alias("bias"))
            .unionByName(model.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("user_bias").alias("bias"))))


def predict_biases(rows: DataFrame, model: BiasModel, use_user: bool = True) -> DataFrame:
    """Add ``prediction = mu + b_item (+ b_user)``; a missing effect gives null."""
    out = rows.join(model.items, "item_id", "left")
    pred = F.lit(model.mu).cast("double") + F.col("item_bias")
    if use_user:
        out = out.join(model.users, "user_id", "left")
        pred = pred + F.col("user_bias")
    return out.withColumn("prediction", pred)


def score(predicted: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``n_scored`` and ``rmse`` (null unless all rows are scored)."""
    return predicted.agg(*rmse_columns(prediction, "rating"))


def bias_leaderboard(train: DataFrame, test: DataFrame, item_lambda: float = 2.0,
                     shared_lambda: float = 2.0, methods: tuple[str, str, str] = (
                         "Baseline model", "Movie effect, regularized", "Movie + user, regularized"),
                     mu: float | None = None) -> DataFrame:
    """Three-row leaderboard ``step, method, rmse`` for the nested bias models.

    Step 1 predicts ``mu``; step 2 ``mu + b_item`` shrunk with ``item_lambda``;
    step 3 ``mu + b_item + b_user``, both shrunk with ``shared_lambda``. The
    test rows are joined to the effect tables once and all three errors are
    summed in a single aggregate.
    """
    mu = mean_value(train) if mu is None else mu
    stats = item_stats(train)
    items = stats.select(
        "item_id",
        shrunk("s_i", "n_i", mu, item_lambda).alias("_bi_item"),
        shrunk("s_i", "n_i", mu, shared_lambda).alias("item_bias"))
    users = user_bias(train, mu, items.select("item_id", "item_bias"), shared_lambda)
    scored = (test.select("user_id", "item_id", "rating")
              .join(items, "item_id", "left").join(users, "user_id", "left"))
    preds = {
        1: F.lit(mu).cast("double"),
        2: F.lit(mu).cast("double") + F.col("_bi_item"),
        3: F.lit(mu).cast("double") + F.col("item_bias") + F.col("user_bias"),
    }
    aggs = [F.count(F.lit(1)).alias("n")]
    for step, p in preds.items():
        aggs += [F.count(p).alias(f"c{step}"), F.avg(F.pow(p - F.col("rating"), F.lit(2.0))).alias(f"m{step}")]
    totals = scored.agg(*aggs)
    rows = [F.struct(F.lit(step).alias("step"), F.lit(methods[step - 1]).alias("method"),
                     F.when((F.col(f"c{step}") == F.col("n")) & (F.col("n") > 0), F.sqrt(F.col(f"m{step}"))).alias("rmse"))
            for step in preds]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.step", "r.method", "r.rmse")
