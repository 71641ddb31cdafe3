"""Parsers for the raw ``::``-separated exports.

Both exports arrive as one text line per row. Parsing is plain column
expressions (split, trim, regex checks, ``try_cast``) so it runs inside the scan
stage with no Python per row. Lines that do not parse are never silently lost:
each parser returns the good rows and a quarantine of rejected lines with a
reason, and the two together account for every input line.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import on_half_star_grid

SEPARATOR = "::"
# \z is the very end; $ would also match before a last line break.
DIGITS = r"^[0-9]+\z"
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Timestamps count microseconds in 64 bits.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6


class Parsed(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, leaving everything else."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _decimal_long(text: Column) -> Column:
    """The value of a plain decimal integer, or null for anything else."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 as a timestamp without time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """Parse ``user::item::rating::epoch_seconds`` lines into typed ratings.

    A good line has exactly four fields; spaces and tabs around a field are
    ignored; ids and the time are decimal integers and the rating is one of the
    half-star values. Repeated lines and re-rated pairs are all kept: reading
    does not merge. Rejected lines keep ``line_id``, ``file``, ``line_no`` and
    the raw ``line`` with the first failed check as ``reason``.
    """
    line = strip_one_cr(F.col("line"))
    fields = F.split(line, SEPARATOR, -1)

    def field(i: int) -> Column:
        return F.btrim(F.get(fields, i), F.lit(" \t"))

    user = _decimal_long(field(0))
    item = _decimal_long(field(1))
    rating_text = field(2)
    rating = F.when(rating_text.rlike(NUMBER), rating_text.try_cast("double"))
    time_text = field(3)
    seconds = _decimal_long(time_text)
    seconds = F.when(seconds <= MAX_EPOCH_SECONDS, seconds)

    typed = lines.select(
        "line_id", "file", "line_no", "line",
        F.btrim(line, F.lit(" \t")).alias("_trimmed"),
        F.size(fields).alias("_n_fields"),
        user.alias("user_id"), item.alias("item_id"),
        rating.alias("rating"), seconds.alias("_seconds"),
    )
    reason = (
        F.when(F.col("_trimmed") == "", F.lit("blank"))
        .when(F.col("_n_fields") != 4, F.lit("field_count"))
        .when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("item_id").isNull(), F.lit("bad_item"))
        .when(~on_half_star_grid("rating"), F.lit("bad_rating"))
        .when(F.col("_seconds").isNull(), F.lit("bad_time"))
    )
    checked = typed.withColumn("reason", reason)
    rows = checked.filter(F.col("reason").isNull()).select(
        "line_id", "user_id", "item_id", "rating",
        epoch_seconds_to_ntz(F.col("_seconds")).alias("rated_at"),
    )
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "line_id", "file", "line_no", "line", "reason")
    return Parsed(rows, rejected)


def parse_catalog_lines(movie_lines: DataFrame) -> Parsed:
    """Parse ``id::title::genres`` catalog lines into one row per item.

    A line is split on ``::`` into at most three fields, so a title holding
    ``::`` leaves the rest in the genres field; missing fields are empty
    strings. Title and genres are kept byte for byte after removing one
    trailing carriage return. Lines whose id is not a decimal integer are
    rejected as ``bad_id``; when an id appears on several lines the largest
    ``line_id`` wins and the others are rejected as ``superseded``.
    """
    line = strip_one_cr(F.col("line"))
    parts = F.split(line, SEPARATOR, 3)
    parsed = movie_lines.select(
        "line_id", "line",
        _decimal_long(F.get(parts, 0)).alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )
    valid = parsed.filter(F.col("item_id").isNotNull())
    winners = valid.groupBy("item_id").agg(
        F.max(F.struct("line_id", "title", "genres")).alias("w"))
    items = winners.select(
        "item_id", F.col("w.title").alias("title"), F.col("w.genres").alias("genres"))
    superseded = (valid.join(winners.select("item_id", F.col("w.line_id").alias("_win")), "item_id")
                  .filter(F.col("line_id") != F.col("_win"))
                  .select("line_id", "line", F.lit("superseded").alias("reason")))
    bad_id = parsed.filter(F.col("item_id").isNull()).select(
        "line_id", "line", F.lit("bad_id").alias("reason"))
    return Parsed(items, bad_id.unionByName(superseded))


def read_catalog(movie_lines: DataFrame) -> DataFrame:
    """The item catalog: ``item_id, title, genres``, one row per item."""
    return parse_catalog_lines(movie_lines).rows
