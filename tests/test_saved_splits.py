"""Splits are saved once for the files they were made from."""

from pathlib import Path

from halfstar.plans import datasets as D
from halfstar.plans import queries as Q
from halfstar.session import state_path

SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp_ntz"


def test_a_split_is_reused_until_its_input_changes(spark, tmp_path):
    def saved():
        return set(Path(state_path(spark, "splits").removeprefix("file:")).glob("*/v=*"))

    rows = [(u, i, (u * i % 10 + 1) / 2, None) for u in range(30) for i in range(10)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/ratings.parquet")
    before = saved()
    first = sorted(map(tuple, D.outer_split(spark, str(tmp_path)).drop("rated_at").collect()))
    made = saved() - before
    assert len(made) == 1 and len(first) == 300
    assert Q.distinct_counts(spark, str(tmp_path)).first().n_users == 30
    assert Q.rating_histogram(spark, str(tmp_path)).count() == 10
    assert saved() - before == made
    spark.createDataFrame([(99, 1, 3.0, None)], SCHEMA).write.mode("append").parquet(f"{tmp_path}/ratings.parquet")
    assert D.outer_split(spark, str(tmp_path)).count() == 301 and len(saved() - before) == 2
