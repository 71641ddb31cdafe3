"""Loading the rating service's tables with explicit schemas.

Each table lives as Parquet under a data folder, one ``<name>.parquet`` per
table. Readers never infer types: the schema below is applied to the scan, so a
file with a drifted type fails loudly instead of changing the analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
])

MOVIE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def load_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movie_lines")


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rating_lines")
