"""An exactly-once table sink for ``foreachBatch``.

Structured Streaming replays a micro-batch after a restart when the batch's
output was written but its completion was not yet recorded in the query
checkpoint. To make the table immune to replays, each attempt at batch ``b``
writes to its own folder ``batch=<b>/attempt=<random>`` and, once Spark's job
commit has put all files in place, appends ``(batch_id, attempt)`` to the
table's commit log. Readers take exactly one committed attempt per batch id, so a
replayed batch is never counted twice and a half-written attempt is never seen.
Nothing is deleted; superseded attempts can be removed by a retention job.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "commits"
COMMIT_SCHEMA = "batch_id long, attempt string, committed_at timestamp"


def commit_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's rows under ``root`` and record the commit."""
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    path = f"{root.rstrip('/')}/data/batch={int(batch_id):012d}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
     .select("batch_id", "attempt", F.current_timestamp().alias("committed_at"))
     .coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{COMMITS}"))
    return path


def chosen_attempts(spark: SparkSession, root: str) -> DataFrame | None:
    """``batch, attempt``: the first committed attempt of each batch id."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None
    return (log.groupBy("batch_id").agg(F.min(F.struct("committed_at", "attempt")).alias("c"))
            .select(F.col("batch_id").alias("batch"), F.col("c.attempt").alias("attempt")))


def read_committed(spark: SparkSession, root: str, schema: T.StructType | str,
                   before: int | None = None) -> DataFrame:
    """All committed rows of the table, exactly one attempt per batch.

    One scan of the data folder, whose ``batch=``/``attempt=`` folders are
    partition columns, semi-joined to the chosen attempts (one small row per
    batch, so the broadcast grows with the number of batches, not with the
    data). ``before`` leaves out the batch of that id and all later ones.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    chosen = chosen_attempts(spark, root)
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()),
                                              T.StructField("attempt", T.StringType())])
    if chosen is None:
        rows = spark.createDataFrame([], full)
    else:
        if before is not None:
            chosen = chosen.filter(F.col("batch") < before)
        data = spark.read.schema(full).option("basePath", f"{root.rstrip('/')}/data").parquet(f"{root.rstrip('/')}/data")
        rows = data.join(F.broadcast(chosen), ["batch", "attempt"], "left_semi")
    return rows.select(*[f.name for f in schema.fields])
