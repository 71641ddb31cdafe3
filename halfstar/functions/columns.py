"""Column expressions shared by the operators.

Everything here returns a JVM-side ``Column`` so that it stays inside whole-stage
code generation; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star values a rating may take: half stars from 0.5 to 5.0.
HALF_STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
RATING_MIN = 0.5
RATING_MAX = 5.0
# Stands for a missing time where times are numbers: before every time that Spark can hold.
NO_TIME = -2**62

# The five main genre labels that get a 0/1 flag, and their flag column names.
MAIN_GENRES = ["Action", "Adventure", "Comedy", "Drama", "Thriller"]


def genre_flag_name(genre: str) -> str:
    return "genre_" + genre.lower()


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_half_star_grid(c: str | Column = "rating") -> Column:
    """True when the value is one of 0.5, 1.0, ..., 5.0 (false for null or NaN)."""
    return F.coalesce(col_of(c).isin(HALF_STAR_VALUES), F.lit(False))


def clamp(c: str | Column, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Bound a prediction to [lo, hi]; a null stays null.

    ``least``/``greatest`` skip nulls, so without the guard a missing
    prediction would become ``hi``.
    """
    x = col_of(c)
    return F.when(x.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def seeded_hash(seed: int | str, *cols: str) -> Column:
    """Lower-case hex md5 of ``'<seed>:<col1>:<col2>...'`` with decimal ids.

    Ordering rows by this value gives a repeatable pseudo-random order that does
    not depend on partitioning, unlike ``rand(seed)``.
    """
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def latest_rating_winner() -> Column:
    """Aggregate picking, per group, the rating given last.

    The latest ``rated_at`` wins, a null time counting as oldest; equal times
    are broken by the higher rating. Returns a struct with ``rated_at`` and
    ``rating``. As a plain ``max`` it combines map-side, so a hot key costs no
    more than any other.
    """
    return F.max(F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.col("rated_at").alias("rated_at"),
        F.col("rating").alias("rating"),
    ))


def latest_half_star() -> Column:
    """``latest_rating_winner`` for half-star ratings and times without a zone.

    Time and rating are compared as one whole number: microseconds times 16
    plus the half stars. Spark keeps the maximum of a number in a hash table,
    while for the maximum of a struct it sorts all rows.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = (F.col("rated_at") - epoch).cast("interval second").cast("decimal(18,6)")
    best = F.max(F.coalesce((seconds * 16_000_000).cast("bigint"), F.lit(NO_TIME)) + (F.col("rating") * 2).cast("bigint"))
    time = F.make_dt_interval(secs=(F.shiftright(best, 4) / F.lit(Decimal(1_000_000))).cast("decimal(18,6)"))
    return F.struct(F.when(best >= NO_TIME + 16, epoch + time).alias("rated_at"),
                    (best.bitwiseAND(F.lit(15)) / 2).alias("rating"))


def genre_flags(genres: str | Column = "genres", labels: Sequence[str] = MAIN_GENRES) -> dict[str, Column]:
    """0/1 flag columns: 1 when ``genres`` contains the exact, case-sensitive label."""
    g = col_of(genres)
    return {genre_flag_name(lbl): F.coalesce(g.contains(lbl), F.lit(False)).cast("int") for lbl in labels}


def exact_ceil(p: float | str | Fraction, n: str) -> Column:
    """``ceil(p * n)`` in exact integer arithmetic on the decimal value of ``p``.

    ``n`` names a long column. ``0.35 * 20`` in doubles is 7.000000000000001,
    whose ceiling would be 8; the fraction 7/20 avoids that.
    """
    frac = Fraction(str(p)) if not isinstance(p, Fraction) else p
    num, den = frac.numerator, frac.denominator
    return F.expr(f"(CAST(`{n}` AS BIGINT) * {num} + {den - 1}) div {den}")


def rmse_columns(prediction: str | Column = "prediction", rating: str | Column = "rating") -> list[Column]:
    """``n``, ``n_scored`` and ``rmse`` aggregates.

    ``avg`` skips nulls, so an unscored row would silently vanish from the
    error; the RMSE is therefore null unless every row has a prediction.
    """
    p, r = col_of(prediction), col_of(rating)
    n = F.count(F.lit(1))
    n_scored = F.count(p)
    rmse = F.when((n == n_scored) & (n > 0), F.sqrt(F.avg(F.pow(p - r, F.lit(2.0)))))
    return [n.alias("n"), n_scored.alias("n_scored"), rmse.alias("rmse")]


def double_grid(start: float, stop: float, step: float) -> list[float]:
    """Inclusive arithmetic grid of doubles with exact decimal steps."""
    fs, fe, fst = Fraction(str(start)), Fraction(str(stop)), Fraction(str(step))
    out, x = [], fs
    while x <= fe:
        out.append(float(x))
        x += fst
    return out
